"""Reference SQL for DuckDB: an independent statement of what the jobs compute.

Each constant below is one job's result written as plain SQL over the raw
feeds, registered as views under their own names. The tests run both the
Spark job and this SQL on the same files and compare the results. The SQL is
written for clarity, not speed: it is a second, simpler reading of the same
rules, so that a mistake has to be made twice to go unnoticed.
"""

from __future__ import annotations

# A plain signed decimal.
_DEC = r"-?[0-9]+(\.[0-9]+)?"


def _num(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{_DEC}') THEN CAST({text} AS DOUBLE) END"


def _key(col: str) -> str:
    return f"nullif(regexp_replace(upper({col}), '[^A-Z0-9]', '', 'g'), '')"


def _ts(col: str, pattern: str, y: int, m: int, d: int, hh: int = 0, mi: int = 0, ss: int = 0) -> str:
    def g(i: int, default: str) -> str:
        if i == 0:
            return default
        return f"coalesce(try_cast(nullif(regexp_extract(trim({col}), '^{pattern}$', {i}), '') AS INTEGER), {default})"

    text = (
        f"printf('%04d-%02d-%02d %02d:%02d:%02d', {g(y, '0')}, {g(m, '0')}, {g(d, '1')}, "
        f"{g(hh, '0')}, {g(mi, '0')}, {g(ss, '0')})"
    )
    return f"CASE WHEN regexp_full_match(trim({col}), '{pattern}') THEN try_cast({text} AS TIMESTAMP) END"


def _coalesce(*parts: str) -> str:
    return "coalesce(" + ", ".join(parts) + ")"


_DAY_FIRST = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?)?"
_ISO = r"([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?"


def _telemetry_ts(col: str) -> str:
    return _coalesce(_ts(col, _DAY_FIRST, 3, 2, 1, 5, 6, 8), _ts(col, _ISO, 1, 2, 3, 5, 6, 7))


def _tel_num(col: str) -> str:
    text = f"trim(replace(replace({col}, '.', ''), ',', '.'))"
    return f"coalesce({_num(text)}, 0.0)"


def _speed_num(col: str) -> str:
    t = f"trim({col})"
    text = f"(CASE WHEN contains({t}, ',') THEN replace(replace({t}, '.', ''), ',', '.') ELSE {t} END)"
    return _num(text)


def _money(col: str) -> str:
    k = f"regexp_replace({col}, '[^0-9,.\\-]', '', 'g')"
    text = (
        f"(CASE WHEN contains({k}, ',') AND contains({k}, '.') THEN replace(replace({k}, '.', ''), ',', '.') "
        f"WHEN contains({k}, ',') THEN replace({k}, ',', '.') ELSE {k} END)"
    )
    return _num(text)


def _r(expr: str, digits: int) -> str:
    scale = 10**digits
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


TELEMETRY = f"""telemetry AS (
  SELECT {_key('plate')} AS unit, {_telemetry_ts('reading_date')} AS ts,
         {_tel_num('distance')} AS km, {_tel_num('litres')} AS litres, {_tel_num('l100')} AS l100,
         brand, company, exported_at
  FROM fuel_readings
  WHERE coalesce(contains(upper(company), 'NORTEVIA') OR contains(upper(company), 'TRANSCAL'), false)
)"""

SPEED = f"""speed_parsed AS (
  SELECT {_key('unit')} AS unit,
         {_coalesce(_ts('event_time', r'([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?', 3, 2, 1, 4, 5, 7), _ts('event_time', _ISO, 1, 2, 3, 5, 6, 7))} AS ts,
         {_speed_num('speed')} AS speed,
         {_speed_num('latitude')} AS lat0, {_speed_num('longitude')} AS lon0,
         location AS place, event_type AS kind, severity AS vendor_grade
  FROM speed_alerts
),
speed_events AS (
  SELECT unit, ts, speed, {_r('speed - 88', 1)} AS excess,
         CASE WHEN abs(lat0) > 90 THEN lat0 / 100 ELSE lat0 END AS lat,
         CASE WHEN abs(lon0) > 180 THEN lon0 / 100 ELSE lon0 END AS lon,
         place, kind, vendor_grade
  FROM speed_parsed WHERE unit IS NOT NULL AND ts IS NOT NULL AND speed > 88
)"""

TRIPS = f"""trips_typed AS (
  SELECT units, {_coalesce(_ts('trip_date', _ISO, 1, 2, 3, 5, 6, 7), _ts('trip_date', r'([0-9]{2})/([0-9]{2})/([0-9]{4})', 3, 1, 2))} AS ts,
         coalesce({_num('delivered_kg')}, 0.0) AS kg
  FROM route_sheets WHERE upper(status) = 'FINALIZADA'
),
trips AS (
  SELECT {_key("split_part(units, ',', 1)")} AS unit, date_trunc('month', ts)::DATE AS month,
         kg / 1000 AS tons, CASE WHEN kg / 1000 > 0 THEN 1 ELSE 0 END AS loaded
  FROM trips_typed WHERE ts IS NOT NULL
)"""

LOADS = f"""known_units AS (SELECT DISTINCT unit FROM telemetry WHERE unit IS NOT NULL),
load_trips AS (
  SELECT row_number() OVER () AS trip_id, coalesce(units, '') AS cell, date_trunc('month', ts)::DATE AS month, kg / 1000 AS tons
  FROM trips_typed WHERE ts IS NOT NULL AND kg > 0
),
load_items AS (
  SELECT trip_id, i AS pos, regexp_replace(upper(string_split(cell, ',')[i]), '[^A-Z0-9]', '', 'g') AS item
  FROM load_trips, range(1, len(string_split(cell, ',')) + 1) r(i)
  WHERE trim(string_split(cell, ',')[i]) <> ''
),
load_choice AS (
  SELECT trip_id, arg_min(item, (CASE WHEN k.unit IS NULL THEN 1 ELSE 0 END) * 100000 + pos) AS unit
  FROM load_items li LEFT JOIN known_units k ON k.unit = li.item GROUP BY trip_id
),
loads AS (
  SELECT coalesce(c.unit, '') AS unit, t.month, sum(t.tons) AS tons
  FROM load_trips t LEFT JOIN load_choice c USING (trip_id) GROUP BY ALL
)"""

SCORES = f"""scores_parsed AS (
  SELECT {_key('plate')} AS unit,
         date_trunc('month', {_coalesce(_ts('month', r'([0-9]{4})-([0-9]{2})', 1, 2, 0), _ts('month', r'([0-9]{4})-([0-9]{2})-([0-9]{2})', 1, 2, 3), _ts('month', _DAY_FIRST, 3, 2, 1, 5, 6, 8), _ts('month', r'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3, 1, 2))})::DATE AS month,
         {_num("regexp_replace(replace(general_score, ',', '.'), '[^0-9.\\-]', '', 'g')")} AS score,
         sheet AS model
  FROM score_sheets
),
scores AS (SELECT * FROM scores_parsed WHERE month IS NOT NULL AND score IS NOT NULL AND length(unit) > 2)"""

REPAIRS = f"""repairs_typed AS (
  SELECT order_id, {_key('plate')} AS unit, {_money('amount')} AS amount,
         {_coalesce(_ts('repair_date', r'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( ([0-9]{1,2}):([0-9]{2}))?', 3, 2, 1, 5, 6), _ts('repair_date', r'([0-9]{4})-([0-9]{2})-([0-9]{2})', 1, 2, 3))} AS ts,
         detail AS description
  FROM repair_orders
),
repairs AS (
  SELECT order_id, unit, amount, ts, date_trunc('month', ts)::DATE AS month, description
  FROM repairs_typed WHERE length(unit) > 2 AND amount > 0
)"""

PURCHASES = f"""purchases AS (
  SELECT * FROM (
    SELECT {_ts('purchase_date', _DAY_FIRST, 3, 2, 1, 5, 6, 8)} AS ts, upper(trim(fuel_type)) AS fuel_type, {_money('price')} AS amount
    FROM fuel_card_log)
  WHERE fuel_type = 'G3' AND ts IS NOT NULL AND ts <= TIMESTAMP '2025-12-15 00:00:00' AND amount > 0
),
price AS (
  SELECT coalesce((SELECT avg(amount) FROM purchases WHERE date_trunc('month', ts) = (SELECT max(date_trunc('month', ts)) FROM purchases)), 2300.0) AS price,
         (SELECT max(date_trunc('month', ts))::DATE FROM purchases) AS month,
         (SELECT count(*) FROM purchases WHERE date_trunc('month', ts) = (SELECT max(date_trunc('month', ts)) FROM purchases)) AS n_rows
)"""

SCOPED = """scope_year AS (
  SELECT max(year(ts)) AS y FROM telemetry WHERE ts IS NOT NULL
),
scope_brands AS (
  SELECT bool_or(brand IS NOT NULL) AS any_brand FROM telemetry, scope_year WHERE year(ts) = y
),
scoped AS (
  SELECT unit, ts, date_trunc('month', ts)::DATE AS month, km, litres, l100, brand, company
  FROM telemetry, scope_year, scope_brands
  WHERE ts IS NOT NULL AND year(ts) = y AND (brand IS NOT NULL OR NOT coalesce(any_brand, false))
)"""

FLEET = "fleet AS (SELECT plate AS unit, model FROM fleet_units)"


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


INGEST_TELEMETRY = _with(TELEMETRY) + "SELECT unit, ts, km, litres, l100, brand, company FROM telemetry"
INGEST_SPEED_EVENTS = _with(SPEED) + "SELECT * FROM speed_events"
INGEST_TRIPS = _with(TRIPS) + "SELECT * FROM trips"
INGEST_LOADS = _with(TELEMETRY, TRIPS, LOADS) + "SELECT unit, month, tons FROM loads"
INGEST_DRIVING_SCORES = _with(SCORES) + "SELECT * FROM scores"
INGEST_REPAIRS = _with(REPAIRS) + "SELECT * FROM repairs"
INGEST_FUEL_PURCHASES = _with(PURCHASES) + "SELECT * FROM purchases"
FUEL_PRICE = _with(PURCHASES) + (
    "SELECT price, month, n_rows::BIGINT AS n_rows, CASE WHEN month IS NULL THEN 'fallback' ELSE 'purchases' END AS origin FROM price"
)
SCOPE_TELEMETRY = _with(TELEMETRY, SCOPED) + "SELECT * FROM scoped"
MONTHLY_CONSUMPTION = _with(TELEMETRY, SCOPED) + (
    f"SELECT month, sum(litres) AS litres, sum(km) AS km, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100 "
    "FROM scoped GROUP BY month"
)
MONTHLY_HISTORY = _with(TELEMETRY) + (
    "SELECT month, (row_number() OVER (ORDER BY month) - 1)::INTEGER AS t, litres, km, "
    f"{_r('litres / km * 100', 2)} AS l100, (count(*) OVER ())::INTEGER AS n_months FROM ("
    "SELECT date_trunc('month', ts)::DATE AS month, sum(litres) AS litres, sum(km) AS km "
    "FROM telemetry WHERE ts IS NOT NULL AND km > 0 GROUP BY 1)"
)
FLEET_KPIS = _with(TELEMETRY, SCOPED, PURCHASES) + (
    "SELECT litres, km, coalesce(" + _r("litres / nullif(km, 0) * 100", 2) + ", 0.0) AS l100, price, litres * price AS cost, "
    "units, days, coalesce(km / days, 0.0) AS km_per_day FROM ("
    "SELECT coalesce(sum(litres), 0.0) AS litres, coalesce(sum(km), 0.0) AS km, count(DISTINCT unit) AS units, "
    "(trunc((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1)::BIGINT AS days FROM scoped), price"
)
DASHBOARD_CUBE = _with(TELEMETRY, "months AS (SELECT DISTINCT date_trunc('month', ts)::DATE AS m FROM telemetry WHERE ts IS NOT NULL)") + (
    "SELECT year, from_month, to_month, brand, litres, km, coalesce(" + _r("litres / nullif(km, 0) * 100", 2) + ", 0.0) AS l100, units, days FROM ("
    "SELECT year(a) AS year, a AS from_month, b AS to_month, s.brand, sum(t.litres) AS litres, sum(t.km) AS km, count(DISTINCT t.unit) AS units, "
    "(trunc((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1)::BIGINT AS days "
    "FROM (SELECT x.m AS a, y.m AS b FROM months x, months y WHERE year(x.m) = year(y.m) AND x.m <= y.m) "
    "CROSS JOIN (SELECT DISTINCT brand FROM telemetry WHERE brand IS NOT NULL UNION ALL SELECT NULL) s "
    "JOIN telemetry t ON date_trunc('month', t.ts) BETWEEN a AND b AND (t.brand = s.brand OR (s.brand IS NULL AND (t.brand IS NOT NULL OR NOT EXISTS "
    "(SELECT 1 FROM telemetry n WHERE n.brand IS NOT NULL AND date_trunc('month', n.ts) BETWEEN a AND b)))) GROUP BY a, b, s.brand)"
)
MODEL_PERFORMANCE = _with(TELEMETRY, SCOPED, FLEET) + (
    "SELECT m.model, coalesce(sum(s.litres), 0.0) AS litres, coalesce(sum(s.km), 0.0) AS km, "
    "coalesce(" + _r("sum(s.litres) / nullif(sum(s.km), 0) * 100", 2) + ", 0.0) AS l100, count(DISTINCT s.unit) AS units "
    "FROM (SELECT DISTINCT model FROM fleet UNION SELECT 'HX-440') m "
    "LEFT JOIN (SELECT s.*, coalesce(f.model, 'HX-440') AS model FROM scoped s LEFT JOIN fleet f USING (unit)) s USING (model) "
    "GROUP BY m.model"
)
ASSIGN_MODEL = _with(TELEMETRY, FLEET) + (
    "SELECT u.unit, coalesce(f.model, 'HX-440') AS model, f.unit IS NOT NULL AS listed "
    "FROM (SELECT DISTINCT unit FROM telemetry WHERE unit IS NOT NULL) u LEFT JOIN fleet f USING (unit)"
)
KEY_COVERAGE = _with(TELEMETRY, SCORES, FLEET) + (
    "SELECT unit, unit IN (SELECT unit FROM telemetry WHERE unit IS NOT NULL) AS in_telemetry, "
    "unit IN (SELECT unit FROM scores WHERE unit IS NOT NULL) AS in_scores, "
    "(unit IN (SELECT unit FROM telemetry WHERE unit IS NOT NULL)) AND (unit IN (SELECT unit FROM scores WHERE unit IS NOT NULL)) AS in_both "
    "FROM fleet"
)
LATE_READINGS_REPORT = _with(TELEMETRY) + (
    "SELECT date_trunc('month', ts)::DATE AS month, count(*) AS n_rows, "
    "count(*) FILTER (WHERE exported_at >= date_trunc('month', ts) + INTERVAL 2 MONTH) AS late_rows, "
    "max(trunc((epoch(exported_at) - epoch(ts)) / 86400))::BIGINT AS max_lag_days "
    "FROM telemetry WHERE ts IS NOT NULL GROUP BY 1"
)
DUPLICATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table, (SELECT count(*) FROM {t}) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"
    for t in ("fuel_readings", "speed_alerts", "route_sheets", "score_sheets", "repair_orders", "fuel_card_log")
)
EMPTY_TRIP_RATE = (
    _with(TELEMETRY, SCOPED, TRIPS,
          "scoped_trips AS (SELECT trips.* FROM trips, scope_year WHERE unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL) AND year(month) = y)")
    + "SELECT 'unit' AS level, unit, count(*) AS trips, sum(loaded)::BIGINT AS loaded, (count(*) - sum(loaded))::BIGINT AS empty, "
    + _r("(count(*) - sum(loaded)) / count(*) * 100", 1)
    + " AS empty_pct, NULL::VARCHAR AS rating FROM scoped_trips WHERE unit IS NOT NULL GROUP BY unit "
    "UNION ALL SELECT 'fleet', NULL, count(*), coalesce(sum(loaded), 0)::BIGINT, (count(*) - coalesce(sum(loaded), 0))::BIGINT, "
    "coalesce((count(*) - sum(loaded)) / nullif(count(*), 0) * 100, 0.0), "
    "CASE WHEN coalesce((count(*) - sum(loaded)) / nullif(count(*), 0) * 100, 0.0) >= 30 THEN 'high' "
    "WHEN coalesce((count(*) - sum(loaded)) / nullif(count(*), 0) * 100, 0.0) >= 15 THEN 'medium' ELSE 'low' END FROM scoped_trips"
)
REPAIR_SPEND = _with(TELEMETRY, SCOPED, REPAIRS, FLEET,
                     "branded AS (SELECT * FROM repairs WHERE unit IN (SELECT unit FROM telemetry WHERE brand IS NOT NULL))",
                     "scoped_repairs AS (SELECT branded.* FROM branded, scope_year WHERE NOT (SELECT bool_or(ts IS NOT NULL) FROM branded) OR year(ts) = y)") + (
    "SELECT (row_number() OVER (ORDER BY sum(amount) DESC, unit))::INTEGER AS rank, unit, coalesce(any_value(f.model), 'HX-440') AS model, "
    "sum(amount) AS spend, count(*) AS repairs FROM scoped_repairs LEFT JOIN fleet f USING (unit) GROUP BY unit"
)
SPEED_SEVERITY = _with(TELEMETRY, SCOPED, SPEED, FLEET,
                       "aligned AS (SELECT * FROM speed_events WHERE unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL) "
                       "AND date_trunc('month', ts) BETWEEN (SELECT min(month) FROM scoped) AND (SELECT max(month) FROM scoped))") + (
    "SELECT (row_number() OVER (ORDER BY sum(excess) DESC, unit))::INTEGER AS rank, unit, coalesce(any_value(f.model), 'HX-440') AS model, "
    f"count(*) AS events, {_r('sum(excess)', 1)} AS severity, max(speed) AS max_speed, {_r('avg(speed::DECIMAL(38,9))::DOUBLE', 1)} AS mean_speed, "
    f"{_r('avg(excess::DECIMAL(38,9))::DOUBLE', 1)} AS mean_excess, {_r('max(speed) - 88', 1)} AS max_over FROM aligned LEFT JOIN fleet f USING (unit) GROUP BY unit"
)

GEO = """geo AS (
  SELECT e.unit, coalesce(f.model, 'HX-440') AS model, e.ts, e.speed, e.excess, e.lat, e.lon, e.place
  FROM speed_events e LEFT JOIN fleet f USING (unit), scope_year
  WHERE year(e.ts) = y AND e.lat IS NOT NULL AND e.lon IS NOT NULL
    AND e.lat BETWEEN -55 AND -21 AND e.lon BETWEEN -74 AND -53 AND e.excess >= 0
)"""

SPEEDING_KPIS = _with(TELEMETRY, SCOPED, SPEED, FLEET, GEO) + (
    "SELECT count(*)::BIGINT AS events, coalesce(sum(excess), 0.0) AS severity, max(speed) AS max_speed, "
    "count(DISTINCT unit)::BIGINT AS units, avg(lat) AS mean_lat, avg(lon) AS mean_lon FROM geo"
)
SPEEDING_HOTSPOTS = _with(TELEMETRY, SCOPED, SPEED, FLEET, GEO) + (
    "SELECT * FROM (SELECT (row_number() OVER (ORDER BY sev DESC, clat, clon))::INTEGER AS rank, clat / 10 AS cell_lat, "
    f"clon / 10 AS cell_lon, events, {_r('sev', 1)} AS severity, max_speed, units, place FROM ("
    "SELECT round_even(lat * 10, 0)::BIGINT AS clat, round_even(lon * 10, 0)::BIGINT AS clon, count(*) AS events, "
    "sum(excess) AS sev, max(speed) AS max_speed, string_agg(DISTINCT unit, ', ' ORDER BY unit) AS units, "
    "first(place ORDER BY ts, unit, place NULLS FIRST) AS place FROM geo GROUP BY 1, 2)) WHERE rank <= 15"
)
CONSUMPTION_PIVOT = _with(TELEMETRY, SCOPED) + (
    f"SELECT unit, month, {_r('avg(l100::DECIMAL(38,9))::DOUBLE', 2)} AS l100 FROM scoped WHERE l100 > 0 AND unit IN "
    "(SELECT unit FROM scoped WHERE unit IS NOT NULL GROUP BY unit HAVING sum(km) > 0) GROUP BY unit, month"
)
CONSUMPTION_RANKING = _with(
    TELEMETRY, SCOPED,
    f"per_unit AS (SELECT unit, {_r('avg(l100::DECIMAL(38,9))::DOUBLE', 2)} AS l100 FROM scoped WHERE unit IS NOT NULL AND l100 > 0 GROUP BY unit)",
    "lists AS (SELECT 'best' AS list, row_number() OVER (ORDER BY l100, unit) AS rank, unit, l100 FROM per_unit QUALIFY rank <= 10 "
    "UNION ALL SELECT 'worst', row_number() OVER (ORDER BY l100 DESC, unit) AS rank, unit, l100 FROM per_unit QUALIFY rank <= 10)",
) + (
    "SELECT list, rank::INTEGER AS rank, unit, l100, (CASE WHEN max(l100) OVER w = min(l100) OVER w THEN 50 "
    "ELSE floor((l100 - min(l100) OVER w) / (max(l100) OVER w - min(l100) OVER w) * 100) END)::INTEGER AS position "
    "FROM lists WINDOW w AS (PARTITION BY list)"
)
MONTHLY_PRODUCTIVITY = _with(
    TELEMETRY, SCOPED, TRIPS, LOADS,
    "scoped_loads AS (SELECT unit, month, sum(tons) AS tons FROM loads, scope_year "
    "WHERE unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL) AND year(month) = y GROUP BY ALL)",
    "unit_months AS (SELECT unit, month, sum(km) AS km, sum(litres) AS litres FROM scoped WHERE unit IS NOT NULL "
    "GROUP BY ALL HAVING sum(km) > 0)",
) + (
    "SELECT unit, month, km, litres, coalesce(tons, 0.0) AS tons, CASE WHEN coalesce(tons, 0.0) > 0 AND litres > 0 "
    f"THEN {_r('coalesce(tons, 0.0) * km / litres', 2)} END AS tonkm FROM unit_months LEFT JOIN scoped_loads USING (unit, month)"
)


SCOPED_LOADS = """scoped_loads AS (
  SELECT unit, month, tons FROM loads, scope_year
  WHERE unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL) AND year(month) = y
)"""
SCOPED_TRIPS = """scoped_trips AS (
  SELECT trips.* FROM trips, scope_year
  WHERE unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL) AND year(month) = y
)"""
SCOPED_REPAIRS = """branded AS (SELECT * FROM repairs WHERE unit IN (SELECT unit FROM telemetry WHERE brand IS NOT NULL)),
scoped_repairs AS (
  SELECT branded.* FROM branded, scope_year
  WHERE NOT coalesce((SELECT bool_or(ts IS NOT NULL) FROM branded), false) OR year(ts) = y
)"""

LOAD_KPIS = _with(TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS) + (
    "SELECT coalesce(sum(tons), 0.0) AS total_tons, count(DISTINCT unit) FILTER (WHERE tons > 0) AS loaded_units, "
    "(SELECT count(DISTINCT unit) FROM scoped) AS active_units, "
    "coalesce(coalesce(sum(tons), 0.0) / nullif(count(DISTINCT unit) FILTER (WHERE tons > 0), 0), 0.0) AS tons_per_loaded_unit, "
    "count(DISTINCT month) AS months_with_load FROM scoped_loads"
)
MONTH_OVER_MONTH = _with(
    TELEMETRY, SCOPED,
    f"m AS (SELECT month, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100 FROM scoped GROUP BY month)",
) + (
    "SELECT month, prev_month, l100, prev_l100, l100 - prev_l100 AS change, "
    "CASE WHEN l100 - prev_l100 > 0 THEN 'up' ELSE 'down' END AS direction FROM ("
    "SELECT month, l100, lag(month) OVER (ORDER BY month) AS prev_month, lag(l100) OVER (ORDER BY month) AS prev_l100 FROM m) "
    "WHERE month = (SELECT max(month) FROM m) AND prev_month IS NOT NULL"
)
MODEL_MONTHLY_CONSUMPTION = _with(TELEMETRY, SCOPED, FLEET) + (
    f"SELECT model, month, sum(litres) AS litres, sum(km) AS km, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100, "
    "count(DISTINCT unit) AS units FROM (SELECT s.*, coalesce(f.model, 'HX-440') AS model FROM scoped s LEFT JOIN fleet f USING (unit)) "
    "GROUP BY model, month"
)
UNIT_MONTHLY = _with(
    TELEMETRY, SCOPED, FLEET,
    f"um AS (SELECT unit, month, sum(litres) AS litres, sum(km) AS km, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100 "
    "FROM scoped WHERE unit IS NOT NULL GROUP BY unit, month)",
    "first_brand AS (SELECT unit, arg_min(brand, (epoch_us(ts)::HUGEINT, brand)) AS brand FROM scoped WHERE unit IS NOT NULL GROUP BY unit)",
) + (
    "SELECT um.unit, month, litres, km, l100, avg(l100::DECIMAL(38,9)) OVER (PARTITION BY um.unit)::DOUBLE AS avg_l100, "
    "sum(litres) OVER (PARTITION BY um.unit) AS total_litres, sum(km) OVER (PARTITION BY um.unit) AS total_km, fb.brand, "
    "coalesce(f.model, 'HX-440') AS model FROM um JOIN first_brand fb USING (unit) LEFT JOIN fleet f USING (unit)"
)
SCOPE_REPAIRS = _with(TELEMETRY, SCOPED, REPAIRS, SCOPED_REPAIRS) + "SELECT * FROM scoped_repairs"
KEY_AUDIT = (
    "WITH raw AS (SELECT 'telemetry' AS feed, plate AS raw FROM fuel_readings UNION ALL SELECT 'speed', unit FROM speed_alerts "
    "UNION ALL SELECT 'scores', plate FROM score_sheets UNION ALL SELECT 'repairs', plate FROM repair_orders "
    "UNION ALL SELECT 'fleet', plate FROM fleet_units) "
    f"SELECT feed, raw, {_key('raw')} AS key, length(raw)::INTEGER AS raw_length, "
    "array_to_string(list_transform(string_split(raw, ''), lambda c: printf('%04X', unicode(c))), ' ') AS code_points, "
    f"count(*) AS n_rows, coalesce(bool_or({_key('raw')} IN (SELECT plate FROM fleet_units)), false) AS in_fleet "
    "FROM raw WHERE raw IS NOT NULL GROUP BY feed, raw"
)
PRODUCTIVITY_RANKING = _with(
    TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS,
    "um AS (SELECT unit, month, sum(km) AS km, sum(litres) AS litres FROM scoped WHERE unit IS NOT NULL GROUP BY ALL HAVING sum(km) > 0)",
    "mp AS (SELECT um.*, coalesce(l.tons, 0.0) AS tons FROM um LEFT JOIN (SELECT unit, month, sum(tons) AS tons FROM scoped_loads GROUP BY ALL) l USING (unit, month))",
    "pu AS (SELECT unit, sum(km) AS km, sum(litres) AS litres, sum(tons) AS tons, "
    f"CASE WHEN sum(tons) > 0 AND sum(litres) > 0 THEN {_r('sum(tons) * sum(km) / sum(litres)', 2)} END AS tonkm FROM mp GROUP BY unit)",
) + (
    "SELECT (row_number() OVER (ORDER BY tonkm DESC, unit))::INTEGER AS rank, unit, km, litres, tons, tonkm, "
    "avg(tonkm) OVER () AS fleet_mean FROM pu WHERE tonkm IS NOT NULL"
)
LOAD_DENSITY = _with(
    TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS, SCOPED_TRIPS,
    "pu AS (SELECT unit, sum(km) FILTER (WHERE km > 0) AS km, avg(l100::DECIMAL(38,9)) FILTER (WHERE l100 > 0)::DOUBLE AS l100 "
    "FROM scoped WHERE unit IS NOT NULL GROUP BY unit)",
    "t AS (SELECT unit, sum(tons) AS tons FROM scoped_loads GROUP BY unit)",
    "r AS (SELECT unit, count(*) AS trips, count(*) - sum(loaded) AS empty, "
    f"{_r('(count(*) - sum(loaded)) / count(*) * 100', 1)} AS empty_pct FROM scoped_trips WHERE unit IS NOT NULL GROUP BY unit)",
) + (
    f"SELECT unit, km, {_r('l100', 2)} AS l100, tons, {_r('tons * 1000 / km', 2)} AS kg_km, coalesce(r.trips, 0) AS trips, "
    "coalesce(r.empty, 0)::BIGINT AS empty, coalesce(r.empty_pct, 0.0) AS empty_pct "
    "FROM pu JOIN t USING (unit) LEFT JOIN r USING (unit) WHERE km > 0 AND l100 IS NOT NULL"
)


def _peer(x: str, p: str, higher: bool, floor: float) -> str:
    """Peer score of x from the statistics {p}_n, {p}_mu, {p}_sd."""
    s = f"greatest({p}_sd, CASE WHEN abs({p}_mu) > 1e-9 THEN {floor} * abs({p}_mu) ELSE 0.0 END)"
    z = f"(({x}) - {p}_mu) / {s}" if higher else f"({p}_mu - ({x})) / {s}"
    return (
        f"(CASE WHEN ({x}) IS NULL OR {p}_n <= 1 OR {s} < 1e-9 THEN 1.0 "
        f"ELSE least(greatest(1 + 1.5 * tanh(0.4 * {z}), 0.4), 2.5) END)"
    )


def _stats(x: str, p: str, cond: str = "TRUE") -> str:
    return (
        f"count({x}) FILTER (WHERE {cond}) AS {p}_n, avg({x}) FILTER (WHERE {cond}) AS {p}_mu, "
        f"stddev_pop({x}) FILTER (WHERE {cond}) AS {p}_sd"
    )


ALIGNED = """aligned_events AS (
  SELECT e.* FROM speed_events e
  WHERE e.unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL)
    AND date_trunc('month', e.ts) BETWEEN (SELECT min(month) FROM scoped) AND (SELECT max(month) FROM scoped)
),
aligned_scores AS (
  SELECT * FROM scores WHERE month BETWEEN (SELECT min(month) FROM scoped) AND (SELECT max(month) FROM scoped)
)"""

SHARED = """common AS (SELECT DISTINCT month FROM scoped WHERE l100 > 0 AND month IN (SELECT month FROM loads)),
cmp AS (
  SELECT r.unit, coalesce(t.tons, 0.0) AS tons, r.km, r.litres,
         CASE WHEN coalesce(t.tons, 0.0) > 0 AND r.litres > 0 THEN coalesce(t.tons, 0.0) * r.km / r.litres END AS tonkm
  FROM (SELECT unit, sum(km) AS km, sum(litres) AS litres FROM scoped
        WHERE unit IS NOT NULL AND l100 > 0 AND month IN (SELECT month FROM common) GROUP BY unit) r
  LEFT JOIN (SELECT unit, sum(tons) AS tons FROM loads WHERE month IN (SELECT month FROM common) GROUP BY unit) t USING (unit)
)"""

FEATURES = """features AS (
  SELECT b.unit, coalesce(f.model, 'HX-440') AS model, b.l100, b.km, b.litres, b.months,
         coalesce(ev.events, 0) AS events, coalesce(ev.max_speed, 0.0) AS max_speed,
         coalesce(ev.severity, 0.0) AS severity, coalesce(cmp.tons, 0.0) AS tons, cmp.tonkm, sc.score
  FROM (SELECT unit, avg(l100::DECIMAL(38,9))::DOUBLE AS l100, sum(km) AS km, sum(litres) AS litres,
               count(DISTINCT month) AS months
        FROM scoped WHERE unit IS NOT NULL AND l100 > 0 GROUP BY unit) b
  LEFT JOIN (SELECT unit, count(*) AS events, max(speed) AS max_speed, sum(excess) AS severity
             FROM aligned_events GROUP BY unit) ev USING (unit)
  LEFT JOIN (SELECT unit, avg(score::DECIMAL(38,9))::DOUBLE AS score FROM aligned_scores GROUP BY unit) sc USING (unit)
  LEFT JOIN cmp USING (unit)
  LEFT JOIN fleet f USING (unit)
)"""

_WEIGHTED = (
    "CASE WHEN has_score THEN 0.5 * consumption_score + 0.4 * driving_score + 0.1 * speed_score "
    "WHEN scored_load THEN 0.9 * consumption_score + 0.1 * speed_score "
    "ELSE 0.8 * consumption_score + 0.1 * distance_score + 0.1 * speed_score END * 100"
)

INDEX = f"""peer AS (
  SELECT model, count(*) FILTER (WHERE tonkm > 0) AS pool_n,
         {_stats('tonkm', 'tk', 'tonkm > 0')},
         {_stats('l100', 'rest', 'NOT coalesce(tonkm > 0, false)')},
         {_stats('l100', 'fuel')}, {_stats('km', 'dist')}, {_stats('ln(1 + severity)', 'sev')}, {_stats('score', 'drv')}
  FROM features GROUP BY model
),
flag AS (SELECT coalesce(bool_or(score IS NOT NULL AND tons > 0), false) AS scored_load FROM features),
scored AS (
  SELECT f.unit, f.model, f.score IS NOT NULL AS has_score,
         CASE WHEN pool_n >= 2 AND coalesce(tonkm > 0, false) THEN {_peer('tonkm', 'tk', True, 0.10)}
              WHEN pool_n >= 2 THEN {_peer('l100', 'rest', False, 0.05)}
              ELSE {_peer('l100', 'fuel', False, 0.05)} END AS consumption_score,
         CASE WHEN f.score IS NOT NULL THEN {_peer('f.score', 'drv', True, 0.05)} ELSE 1.0 END AS driving_score,
         {_peer('km', 'dist', True, 0.05)} AS distance_score,
         {_peer('ln(1 + severity)', 'sev', False, 0.30)} AS speed_score,
         CASE WHEN coalesce(tonkm > 0, false) THEN {_peer('tonkm', 'tk', True, 0.10)} ELSE 1.0 END AS load_score,
         scored_load
  FROM features f JOIN peer USING (model), flag
),
indexed AS (SELECT *, coalesce({_r(_WEIGHTED, 1)}, 100.0) AS idx FROM scored)"""

ALIGN_SPEED_EVENTS = _with(TELEMETRY, SCOPED, SPEED, SCORES, ALIGNED) + "SELECT * FROM aligned_events"
ALIGN_DRIVING_SCORES = _with(TELEMETRY, SCOPED, SPEED, SCORES, ALIGNED) + "SELECT unit, month, score, model FROM aligned_scores"
SCOPE_LOADS = _with(TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS, SCOPED_TRIPS) + (
    "SELECT 'loads' AS source, unit, month, tons, NULL::INTEGER AS loaded FROM scoped_loads "
    "UNION ALL SELECT 'trips', unit, month, tons, loaded FROM scoped_trips"
)
GEO_EVENTS = _with(TELEMETRY, SCOPED, SPEED, FLEET, GEO) + "SELECT * FROM geo"
GRADE_EVENTS = _with(TELEMETRY, SCOPED, SPEED, FLEET, GEO) + (
    "SELECT unit, ts, lat, lon, excess, CASE WHEN excess >= 15 THEN 'severe' WHEN excess >= 7 THEN 'medium' ELSE 'light' END AS grade, "
    "excess AS weight FROM geo"
)
COMMON_MONTH_PRODUCTIVITY = _with(TELEMETRY, SCOPED, TRIPS, LOADS, SHARED) + "SELECT * FROM cmp"
UNIT_FEATURES = _with(TELEMETRY, SCOPED, SPEED, SCORES, TRIPS, LOADS, FLEET, ALIGNED, SHARED, FEATURES) + "SELECT * FROM features"
PEER_SCORES = _with(TELEMETRY, SCOPED, SPEED, SCORES, TRIPS, LOADS, FLEET, ALIGNED, SHARED, FEATURES) + (
    f"SELECT f.unit, f.model, f.l100 AS value, {_peer('f.l100', 'fuel', False, 0.05)} AS score "
    f"FROM features f JOIN (SELECT model, {_stats('l100', 'fuel')} FROM features GROUP BY model) USING (model)"
)
EFFICIENCY_RANKING = _with(TELEMETRY, SCOPED, SPEED, SCORES, TRIPS, LOADS, FLEET, ALIGNED, SHARED, FEATURES, INDEX) + (
    "SELECT (row_number() OVER (ORDER BY idx DESC, unit))::INTEGER AS rank, unit, model, idx AS index, "
    "CASE WHEN idx >= 105 THEN 'efficient' WHEN idx >= 95 THEN 'normal' WHEN idx >= 85 THEN 'attention' ELSE 'critical' END AS class, "
    "has_score, consumption_score, driving_score, distance_score, speed_score, load_score FROM indexed"
)


_CHAIN = (TELEMETRY, SCOPED, SPEED, SCORES, TRIPS, LOADS, FLEET, ALIGNED, SHARED, FEATURES, INDEX)

UNIT_TOTALS = f"""unit_totals AS (
  SELECT unit, sum(litres) AS litres, sum(km) AS km, count(DISTINCT month) AS months,
         {_r('sum(litres) / sum(km) * 100', 2)} AS l100,
         {_r('sum(litres) / count(DISTINCT month)', 0)} AS litres_per_month,
         (trunc((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1)::BIGINT AS days,
         {_r('sum(km) / (trunc((epoch(max(ts)) - epoch(min(ts))) / 86400) + 1)', 0)} AS km_per_day
  FROM scoped WHERE unit IS NOT NULL GROUP BY unit HAVING sum(km) > 0
)"""

UNIT_SUMMARY = _with(*_CHAIN, UNIT_TOTALS) + (
    "SELECT (row_number() OVER (ORDER BY u.l100 DESC, u.unit))::INTEGER AS rank, u.unit, coalesce(f.model, 'HX-440') AS model, "
    "u.litres, u.km, u.months, u.l100, u.litres_per_month, u.days, u.km_per_day, i.idx AS index, "
    "CASE WHEN i.idx >= 105 THEN 'efficient' WHEN i.idx >= 95 THEN 'normal' WHEN i.idx >= 85 THEN 'attention' "
    "WHEN i.idx IS NOT NULL THEN 'critical' END AS class, coalesce(e.events, 0) AS events, e.max_speed "
    "FROM unit_totals u LEFT JOIN fleet f USING (unit) LEFT JOIN indexed i USING (unit) "
    "LEFT JOIN (SELECT unit, count(*) AS events, max(speed) AS max_speed FROM aligned_events GROUP BY unit) e USING (unit)"
)
CONSUMPTION_EXTREMES = _with(TELEMETRY, SCOPED, UNIT_TOTALS) + (
    "SELECT first(unit ORDER BY l100 DESC, unit) AS top_unit, max(l100) AS top_l100, "
    "first(unit ORDER BY l100, unit) AS low_unit, min(l100) AS low_l100, avg(l100) AS mean_l100 "
    "FROM unit_totals HAVING count(*) > 0"
)
CLASS_COUNTS = _with(*_CHAIN) + (
    "SELECT c.class, coalesce(n.units, 0) AS units, fl.* FROM (VALUES ('efficient'), ('normal'), ('attention'), ('critical')) c(class) "
    "LEFT JOIN (SELECT CASE WHEN idx >= 105 THEN 'efficient' WHEN idx >= 95 THEN 'normal' WHEN idx >= 85 THEN 'attention' "
    "ELSE 'critical' END AS class, count(*) AS units FROM indexed GROUP BY 1) n USING (class), "
    "(SELECT coalesce(bool_or(events > 0), false) AS any_speeding, coalesce(bool_or(tons > 0), false) AS any_load, "
    "coalesce(bool_or(score IS NOT NULL), false) AS any_score FROM features) fl"
)
INDEX_PODIUM = _with(
    *_CHAIN,
    "classed AS (SELECT unit, model, idx, CASE WHEN idx >= 105 THEN 'efficient' WHEN idx >= 95 THEN 'normal' "
    "WHEN idx >= 85 THEN 'attention' ELSE 'critical' END AS class FROM indexed)",
    "boards AS (SELECT 'fleet' AS board, * FROM classed UNION ALL SELECT model, * FROM classed)",
) + (
    "SELECT board, rank::INTEGER AS rank, unit, idx AS index, class FROM ("
    "SELECT *, row_number() OVER (PARTITION BY board ORDER BY idx DESC, unit) AS rank, count(*) OVER (PARTITION BY board) AS size "
    "FROM boards) WHERE rank <= 5 AND size >= 5"
)
UNIT_BASE_SHEET = _with(
    *_CHAIN, SCOPED_LOADS, "lt AS (SELECT unit, sum(tons) AS tons FROM scoped_loads GROUP BY unit)"
) + (
    f"SELECT f.unit, f.model, f.km, f.litres, {_r('f.l100', 2)} AS l100, coalesce(lt.tons, 0.0) AS tons, "
    f"CASE WHEN f.km <> 0 AND coalesce(lt.tons, 0.0) <> 0 THEN {_r('coalesce(lt.tons, 0.0) * 1000 / f.km', 2)} ELSE 0.0 END AS kg_km, "
    f"coalesce(CASE WHEN coalesce(lt.tons, 0.0) > 0 AND f.litres > 0 THEN {_r('coalesce(lt.tons, 0.0) * f.km / f.litres', 2)} END, 0.0) AS tonkm, "
    f"{_r('f.score', 2)} AS score, f.events, {_r('f.severity', 1)} AS severity FROM features f LEFT JOIN lt USING (unit)"
)
PEER_BENCHMARKS = _with(
    *_CHAIN,
    "means AS (SELECT model, avg(l100) AS mean_l100, avg(km) AS mean_km, avg(events) AS mean_events, "
    "avg(severity) AS mean_severity, avg(tonkm) AS mean_tonkm, avg(score) AS mean_score FROM features GROUP BY model)",
) + (
    "SELECT f.unit, f.model, mean_l100, mean_km, mean_events, mean_severity, mean_tonkm, mean_score, "
    "f.l100 - mean_l100 AS diff_l100, f.severity - mean_severity AS diff_severity, "
    f"CASE WHEN f.tons > 0 THEN {_r('f.tonkm', 2)} - {_r('mean_tonkm', 2)} END AS diff_tonkm, f.score - mean_score AS diff_score "
    "FROM features f JOIN means USING (model)"
)
PAIRS = """pairs AS (
  SELECT * FROM (
    SELECT s.unit, coalesce(f.model, 'HX-440') AS model, s.score, c.l100, count(*) OVER () AS n
    FROM (SELECT unit, avg(score::DECIMAL(38,9))::DOUBLE AS score FROM aligned_scores GROUP BY unit) s
    JOIN (SELECT unit, avg(l100::DECIMAL(38,9))::DOUBLE AS l100 FROM scoped WHERE unit IS NOT NULL AND l100 > 0 GROUP BY unit) c USING (unit)
    LEFT JOIN fleet f USING (unit))
  WHERE n >= 2
)"""
SCORE_CONSUMPTION_PAIRS = _with(TELEMETRY, SCOPED, SPEED, SCORES, FLEET, ALIGNED, PAIRS) + "SELECT unit, model, score, l100 FROM pairs"
SCORE_CONSUMPTION_FIT = _with(TELEMETRY, SCOPED, SPEED, SCORES, FLEET, ALIGNED, PAIRS) + (
    "SELECT n, slope, my - slope * mx AS intercept, r, score_min, score_max FROM ("
    "SELECT count(*) AS n, CASE WHEN var_pop(score) > 0 THEN covar_pop(score, l100) / var_pop(score) END AS slope, "
    "avg(score) AS mx, avg(l100) AS my, CASE WHEN stddev_pop(score) > 0 AND stddev_pop(l100) > 0 THEN "
    "covar_pop(score, l100) / (stddev_pop(score) * stddev_pop(l100)) END AS r, min(score) AS score_min, max(score) AS score_max "
    "FROM pairs) WHERE n >= 3"
)
MISSING_MODELS = _with(TELEMETRY, SCOPED, SPEED, SCORES, FLEET, ALIGNED, PAIRS) + (
    "SELECT DISTINCT model FROM fleet WHERE model NOT IN (SELECT model FROM pairs)"
)


DENSITY = f"""pu AS (
  SELECT unit, sum(km) FILTER (WHERE km > 0) AS km, avg(l100::DECIMAL(38,9)) FILTER (WHERE l100 > 0)::DOUBLE AS l100
  FROM scoped WHERE unit IS NOT NULL GROUP BY unit
),
lt AS (SELECT unit, sum(tons) AS tons FROM scoped_loads GROUP BY unit),
rt AS (
  SELECT unit, count(*) AS trips, count(*) - sum(loaded) AS empty,
         {_r('(count(*) - sum(loaded)) / count(*) * 100', 1)} AS empty_pct
  FROM scoped_trips WHERE unit IS NOT NULL GROUP BY unit
),
d AS (
  SELECT unit, km, {_r('l100', 2)} AS l100, tons, {_r('tons * 1000 / km', 2)} AS kg_km, coalesce(rt.trips, 0) AS trips,
         coalesce(rt.empty, 0)::BIGINT AS empty, coalesce(rt.empty_pct, 0.0) AS empty_pct
  FROM pu JOIN lt USING (unit) LEFT JOIN rt USING (unit) WHERE km > 0 AND l100 IS NOT NULL
)"""

MONTHLY_PROD = f"""um AS (
  SELECT unit, month, sum(km) AS km, sum(litres) AS litres FROM scoped WHERE unit IS NOT NULL GROUP BY ALL HAVING sum(km) > 0
),
mp AS (
  SELECT um.*, coalesce(l.tons, 0.0) AS tons,
         CASE WHEN coalesce(l.tons, 0.0) > 0 AND litres > 0 THEN {_r('coalesce(l.tons, 0.0) * km / litres', 2)} END AS tonkm
  FROM um LEFT JOIN (SELECT unit, month, sum(tons) AS tons FROM scoped_loads GROUP BY ALL) l USING (unit, month)
)"""

LOAD_PIVOT = _with(
    TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS,
    "totals AS (SELECT unit, sum(tons) AS total, row_number() OVER (ORDER BY sum(tons) DESC, unit) AS rank FROM scoped_loads GROUP BY unit)",
    "cells AS (SELECT unit, month, sum(tons) AS tons FROM scoped_loads GROUP BY unit, month)",
) + (
    "SELECT t.unit, m.month, coalesce(c.tons, 0.0) AS tons, t.total, t.rank::INTEGER AS rank "
    "FROM totals t CROSS JOIN (SELECT DISTINCT month FROM scoped_loads) m LEFT JOIN cells c ON c.unit = t.unit AND c.month = m.month"
)
LOAD_PRODUCTIVITY = _with(
    TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS, SCOPED_TRIPS, DENSITY,
    "med AS (SELECT median(l100) AS med_l100, median(kg_km) AS med_kg_km, count(*) AS n FROM d)",
) + (
    "SELECT unit, l100, kg_km, med_l100, med_kg_km, q AS quadrant, "
    "(CASE q WHEN 'critical' THEN 1 WHEN 'high_consumption' THEN 2 WHEN 'underused' THEN 3 ELSE 4 END)::INTEGER AS priority, empty_pct "
    "FROM (SELECT d.*, med.*, CASE WHEN l100 <= med_l100 AND kg_km >= med_kg_km THEN 'ideal' WHEN l100 <= med_l100 THEN 'underused' "
    "WHEN kg_km >= med_kg_km THEN 'high_consumption' ELSE 'critical' END AS q FROM d, med WHERE n >= 2)"
)
PRODUCTIVITY_KPIS = _with(TELEMETRY, SCOPED, TRIPS, LOADS, SCOPED_LOADS, MONTHLY_PROD) + (
    "SELECT avg(tonkm) AS mean_tonkm, max(tonkm) AS max_tonkm, "
    "first(unit ORDER BY tonkm DESC, unit, month) FILTER (WHERE tonkm IS NOT NULL) AS max_unit, min(tonkm) AS min_tonkm, "
    "first(unit ORDER BY tonkm, unit, month) FILTER (WHERE tonkm IS NOT NULL) AS min_unit, count(DISTINCT month) AS months FROM mp"
)
REPAIR_LISTING = _with(TELEMETRY, SCOPED, REPAIRS, SCOPED_REPAIRS) + (
    "SELECT row_number() OVER (ORDER BY ts DESC NULLS LAST, order_id) AS position, order_id, unit, ts, amount, description "
    "FROM scoped_repairs"
)
REPAIR_KPIS = _with(
    TELEMETRY, SCOPED, REPAIRS, SCOPED_REPAIRS,
    "spend AS (SELECT unit, sum(amount) AS spend, count(*) AS repairs FROM scoped_repairs GROUP BY unit)",
) + (
    "SELECT coalesce(sum(spend), 0.0) AS total_spend, coalesce(sum(repairs), 0)::BIGINT AS total_repairs, "
    "first(unit ORDER BY spend DESC, unit) AS top_unit, max(spend) AS top_spend, "
    "coalesce(sum(spend) / nullif(count(*), 0), 0.0) AS mean_spend, count(*) AS units FROM spend"
)
SOURCE_PROFILE = _with(TELEMETRY, SPEED, TRIPS, LOADS, SCORES, REPAIRS, PURCHASES) + " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, count(*) > 0 AS non_empty, count(*) AS n_rows, {units} AS units, "
    f"min({t})::TIMESTAMP AS first_ts, max({t})::TIMESTAMP AS last_ts, {coords} AS has_coords, {total} AS total FROM {table}"
    for feed, table, units, t, coords, total in (
        ("ingest_telemetry", "telemetry", "count(DISTINCT unit)", "ts", "NULL::BOOLEAN", "NULL::DOUBLE"),
        ("ingest_speed_events", "speed_events", "count(DISTINCT unit)", "ts", "coalesce(bool_or(lat IS NOT NULL), false)", "NULL::DOUBLE"),
        ("ingest_trips", "trips", "count(DISTINCT unit)", "month", "NULL::BOOLEAN", "sum(tons)"),
        ("ingest_loads", "loads", "count(DISTINCT unit)", "month", "NULL::BOOLEAN", "sum(tons)"),
        ("ingest_driving_scores", "scores", "count(DISTINCT unit)", "month", "NULL::BOOLEAN", "NULL::DOUBLE"),
        ("ingest_repairs", "repairs", "count(DISTINCT unit)", "ts", "NULL::BOOLEAN", "sum(amount)"),
        ("ingest_fuel_purchases", "purchases", "NULL::BIGINT", "ts", "NULL::BOOLEAN", "NULL::DOUBLE"),
    )
)
INGEST_FUNNEL = _with(TELEMETRY, SPEED, SCORES, REPAIRS, PURCHASES) + (
    "SELECT feed, sheet, stage, n_rows FROM ("
    "SELECT 'telemetry' AS feed, '' AS sheet, 'raw' AS stage, (SELECT count(*) FROM fuel_readings) AS n_rows "
    "UNION ALL SELECT 'telemetry', '', 'kept', (SELECT count(*) FROM telemetry) "
    "UNION ALL SELECT 'speed', '', unnest(['raw', 'valid_date', 'valid_speed', 'lat_in_range', 'over_limit', 'kept']), "
    "unnest([count(*), count(ts), count(speed), "
    "count(*) FILTER (WHERE (CASE WHEN abs(lat0) > 90 THEN lat0 / 100 ELSE lat0 END) BETWEEN -90 AND 90), "
    "count(*) FILTER (WHERE speed > 88), count(*) FILTER (WHERE unit IS NOT NULL AND ts IS NOT NULL AND speed > 88)]) FROM speed_parsed "
    "UNION ALL SELECT 'scores', model, unnest(['raw', 'valid_month', 'valid_unit', 'valid_score', 'kept']), "
    "unnest([count(*), count(month), count(*) FILTER (WHERE length(unit) > 2), count(score), "
    "count(*) FILTER (WHERE month IS NOT NULL AND score IS NOT NULL AND length(unit) > 2)]) FROM scores_parsed GROUP BY model "
    "UNION ALL SELECT 'repairs', '', 'raw', (SELECT count(*) FROM repair_orders) "
    "UNION ALL SELECT 'repairs', '', 'kept', (SELECT count(*) FROM repairs) "
    "UNION ALL SELECT 'fuel', '', 'raw', (SELECT count(*) FROM fuel_card_log) "
    "UNION ALL SELECT 'fuel', '', 'kept', (SELECT count(*) FROM purchases))"
)
SCOPE_FUNNEL = _with(TELEMETRY, SCOPED, SPEED, REPAIRS, SCOPED_REPAIRS) + (
    "SELECT 'repairs' AS feed, unnest([1, 2, 3])::INTEGER AS step, unnest(['all', 'units', 'dates']) AS stage, "
    "unnest([(SELECT count(*) FROM repairs), (SELECT count(*) FROM branded), (SELECT count(*) FROM scoped_repairs)]) AS n_rows, "
    "(SELECT min(ts) FROM repairs) AS first_ts, (SELECT max(ts) FROM repairs) AS last_ts "
    "UNION ALL SELECT 'speeding', unnest([1, 2, 3, 4]), unnest(['all', 'year', 'period', 'units']), "
    "unnest([count(*), count(*) FILTER (WHERE year(ts) = y), count(*) FILTER (WHERE year(ts) = y), "
    "count(*) FILTER (WHERE year(ts) = y AND unit IN (SELECT unit FROM scoped WHERE unit IS NOT NULL))]), min(ts), max(ts) "
    "FROM speed_events, scope_year GROUP BY y"
)
SCOPE_FACETS = _with(TELEMETRY, SCOPED, SPEED, FLEET, GEO) + (
    "SELECT DISTINCT 'year' AS facet, CAST(year(ts) AS VARCHAR) AS value FROM telemetry WHERE ts IS NOT NULL "
    "UNION SELECT 'month', CAST(month(ts) AS VARCHAR) FROM telemetry, scope_year WHERE year(ts) = y "
    "UNION SELECT 'brand', brand FROM telemetry, scope_year WHERE year(ts) = y AND brand IS NOT NULL "
    "UNION SELECT 'unit', unit FROM telemetry, scope_year WHERE year(ts) = y AND unit IS NOT NULL "
    "UNION SELECT 'geo_unit', unit FROM geo UNION SELECT 'geo_model', model FROM geo "
    "UNION SELECT 'geo_max_excess', printf('%.1f', max(excess)) FROM geo HAVING count(*) > 0"
)
DETECT_SPEED_COLUMN = (
    "WITH c AS (SELECT unnest(['remark', 'speed']) AS \"column\", unnest([0, 1]) AS pos, "
    f"unnest([count({_speed_num('remark')}), count({_speed_num('speed')})]) AS parsed, "
    f"unnest([count(*) FILTER (WHERE {_speed_num('remark')} BETWEEN 50 AND 200), "
    f"count(*) FILTER (WHERE {_speed_num('speed')} BETWEEN 50 AND 200)]) AS in_range FROM speed_alerts) "
    "SELECT \"column\", parsed, in_range, in_range / nullif(parsed, 0) AS share, "
    "coalesce(pos = (SELECT min(pos) FROM c WHERE in_range / nullif(parsed, 0) > 0.5), false) AS chosen FROM c"
)
FLEET_MONTHLY_COST = _with(
    TELEMETRY, SCOPED, PURCHASES,
    f"m AS (SELECT month, sum(litres) AS litres, sum(km) AS km, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100 FROM scoped GROUP BY month)",
    "p AS (SELECT date_trunc('month', ts)::DATE AS pmonth, avg(amount::DECIMAL(38,9))::DOUBLE AS price FROM purchases GROUP BY 1)",
) + (
    "SELECT m.month, m.litres, m.km, m.l100, coalesce(p.price, 2300.0) AS price, p.pmonth AS price_month, "
    "CASE WHEN p.pmonth = m.month THEN 'month' WHEN p.pmonth IS NOT NULL THEN 'earlier' ELSE 'fallback' END AS price_origin, "
    "m.litres * coalesce(p.price, 2300.0) AS cost FROM m ASOF LEFT JOIN p ON m.month >= p.pmonth"
)
UNIT_VS_MODEL_MONTHLY = _with(
    TELEMETRY, SCOPED, FLEET,
    "sm AS (SELECT s.*, coalesce(f.model, 'HX-440') AS model FROM scoped s LEFT JOIN fleet f USING (unit))",
    f"um AS (SELECT unit, month, any_value(model) AS model, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS unit_l100 FROM sm WHERE unit IS NOT NULL GROUP BY unit, month)",
    f"mm AS (SELECT model, month, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS model_l100 FROM sm GROUP BY model, month)",
) + "SELECT unit, month, model, unit_l100, model_l100, unit_l100 - model_l100 AS diff FROM um LEFT JOIN mm USING (model, month)"


def _normal_fit(source: str, y: str, prefix: str, by: str | None = None) -> str:
    """Least-squares coefficients of y on 1, t, t^2 from ``source`` by the normal equations (Cramer's rule).

    Degree 2 with 3 or more points, degree 1 with 2; written on raw powers of t,
    independently of the orthogonal-polynomial form the jobs use.
    """
    s = (
        f"(SELECT count(*)::DOUBLE AS n, sum(t::DOUBLE) AS a1, sum(power(t::DOUBLE, 2)) AS a2, sum(power(t::DOUBLE, 3)) AS a3, "
        f"sum(power(t::DOUBLE, 4)) AS a4, sum({y}) AS b0, sum(t * {y}) AS b1, sum(power(t::DOUBLE, 2) * {y}) AS b2"
        + (f", {by} FROM {source} GROUP BY {by})" if by else f" FROM {source})")
    )

    def det(a, b, c, d, e, f, g, h, i):
        return f"(({a}) * (({e}) * ({i}) - ({f}) * ({h})) - ({b}) * (({d}) * ({i}) - ({f}) * ({g})) + ({c}) * (({d}) * ({h}) - ({e}) * ({g})))"

    d = det("n", "a1", "a2", "a1", "a2", "a3", "a2", "a3", "a4")
    c0 = det("b0", "a1", "a2", "b1", "a2", "a3", "b2", "a3", "a4")
    c1 = det("n", "b0", "a2", "a1", "b1", "a3", "a2", "b2", "a4")
    c2 = det("n", "a1", "b0", "a1", "a2", "b1", "a2", "a3", "b2")
    lin1 = "(n * b1 - a1 * b0) / (n * a2 - a1 * a1)"
    return (
        f"SELECT {by + ', ' if by else ''}n, CASE WHEN n >= 3 THEN {c0} / {d} ELSE (b0 - ({lin1}) * a1) / n END AS {prefix}_c0, "
        f"CASE WHEN n >= 3 THEN {c1} / {d} ELSE {lin1} END AS {prefix}_c1, "
        f"CASE WHEN n >= 3 THEN {c2} / {d} ELSE 0.0 END AS {prefix}_c2 FROM {s} WHERE n >= 2"
    )


HIST = f"""hist AS (
  SELECT month, (row_number() OVER (ORDER BY month) - 1)::INTEGER AS t, litres, km, {_r('litres / km * 100', 2)} AS l100
  FROM (SELECT date_trunc('month', ts)::DATE AS month, sum(litres) AS litres, sum(km) AS km
        FROM telemetry WHERE ts IS NOT NULL AND km > 0 GROUP BY 1)
)"""

FIT = f"""fit_l AS ({_normal_fit('hist', 'l100', 'l100')}),
fit_v AS ({_normal_fit('hist', 'litres', 'litres')}),
fit AS (SELECT fit_l.n, l100_c0, l100_c1, l100_c2, litres_c0, litres_c1, litres_c2 FROM fit_l, fit_v),
resid AS (
  SELECT stddev_pop(l100 - (l100_c0 + l100_c1 * t + l100_c2 * t * t)) AS sigma,
         sum(power(l100 - (l100_c0 + l100_c1 * t + l100_c2 * t * t), 2)) AS ssres,
         sum(power(l100 - (SELECT avg(l100) FROM hist), 2)) AS sstot, max(l100) > min(l100) AS varies
  FROM hist, fit
)"""

FORECAST = """fc AS (
  SELECT step::INTEGER AS step, (last.month + to_months(step))::DATE AS month,
         least(greatest(l100_c0 + l100_c1 * (n - 1 + step) + l100_c2 * power(n - 1 + step, 2), 0.0), 100.0) AS l100,
         greatest(litres_c0 + litres_c1 * (n - 1 + step) + litres_c2 * power(n - 1 + step, 2), 0.0) AS litres,
         price
  FROM fit, price, (SELECT max(month) AS month FROM hist) last,
       (SELECT unnest(range(1, greatest(3, 12 - month((SELECT max(month) FROM hist))) + 1)) AS step) steps
)"""

TREND_FIT = _with(TELEMETRY, HIST, FIT) + (
    "SELECT n::INTEGER AS n_months, (CASE WHEN n >= 3 THEN 2 ELSE 1 END)::INTEGER AS degree, l100_c0, l100_c1, l100_c2, "
    "litres_c0, litres_c1, litres_c2, CASE WHEN varies THEN 1 - ssres / sstot END AS r2, sigma FROM fit, resid"
)
CONSUMPTION_FORECAST = _with(TELEMETRY, PURCHASES, HIST, FIT, FORECAST) + "SELECT step, month, l100, litres, litres * price AS cost FROM fc"
PRICE_SCENARIO_COSTS = _with(TELEMETRY, PURCHASES, HIST, FIT, FORECAST) + (
    "SELECT month, scenario, pct_change, price * (1 + pct_change / 100) AS scenario_price, "
    f"{_r('litres * price / 1e6', 2)} AS base_cost_m, {_r('litres * price * (1 + pct_change / 100) / 1e6', 2)} AS scenario_cost_m, "
    f"{_r('litres * price * (1 + pct_change / 100) / 1e6 - litres * price / 1e6', 2)} AS diff_m FROM fc, price_scenarios"
)
FORECAST_BANDS = _with(TELEMETRY, PURCHASES, HIST, FIT, FORECAST) + (
    "SELECT h.month, 'actual' AS kind, h.l100, CASE WHEN h.month = (SELECT max(month) FROM hist) THEN h.l100 - 1.5 * sigma END AS lower, "
    "CASE WHEN h.month = (SELECT max(month) FROM hist) THEN h.l100 + 1.5 * sigma END AS upper, NULL::DOUBLE AS lower_1s, "
    "NULL::DOUBLE AS upper_1s, NULL::DOUBLE AS change FROM hist h, resid "
    "UNION ALL SELECT f.month, 'forecast', f.l100, f.l100 - 1.5 * sigma, f.l100 + 1.5 * sigma, "
    "CASE WHEN step = 1 THEN f.l100 - sigma END, CASE WHEN step = 1 THEN f.l100 + sigma END, "
    "CASE WHEN step = 1 THEN f.l100 - (SELECT l100 FROM hist ORDER BY month DESC LIMIT 1) END FROM fc f, resid"
)
DEVIATION_ALERT = _with(
    TELEMETRY, SCOPED, HIST, FIT,
    f"ev AS (SELECT month AS eval_month, {_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS actual FROM scoped GROUP BY month ORDER BY month DESC LIMIT 1)",
    "earlier AS (SELECT hist.* FROM hist, ev WHERE hist.month < ev.eval_month)",
    f"refit AS ({_normal_fit('earlier', 'l100', 'e')})",
) + (
    "SELECT eval_month, actual, p AS predicted, actual - p AS deviation, CASE WHEN p = 0 THEN 0.0 ELSE (actual - p) / p * 100 END AS pct, "
    "1.5 * sigma AS threshold, abs(actual - p) > 1.5 * sigma AS alert, CASE WHEN actual - p > 0 THEN 'above' ELSE 'below' END AS direction "
    "FROM (SELECT ev.*, least(greatest(e_c0 + e_c1 * refit.n + e_c2 * refit.n * refit.n, 0.0), 100.0) AS p, sigma "
    "FROM ev, refit, resid WHERE refit.n >= 3)"
)


def _grouped_forecast(key: str, readings: str) -> str:
    return _with(
        TELEMETRY, PURCHASES, FLEET,
        f"r AS ({readings})",
        "gh AS (SELECT " + key + ", month, (row_number() OVER (PARTITION BY " + key + " ORDER BY month) - 1)::INTEGER AS t, litres, "
        + _r("litres / km * 100", 2) + " AS l100 FROM (SELECT " + key + ", date_trunc('month', ts)::DATE AS month, sum(litres) AS litres, "
        "sum(km) AS km FROM r WHERE ts IS NOT NULL AND km > 0 GROUP BY ALL))",
        f"fl AS ({_normal_fit('gh', 'l100', 'l100', key)})",
        f"fv AS ({_normal_fit('gh', 'litres', 'litres', key)})",
        "last AS (SELECT " + key + ", max(month) AS month FROM gh GROUP BY " + key + ")",
    ) + (
        "SELECT " + key + ", step::INTEGER AS step, (last.month + to_months(step))::DATE AS month, "
        "least(greatest(l100_c0 + l100_c1 * (fl.n - 1 + step) + l100_c2 * power(fl.n - 1 + step, 2), 0.0), 100.0) AS l100, "
        "greatest(litres_c0 + litres_c1 * (fl.n - 1 + step) + litres_c2 * power(fl.n - 1 + step, 2), 0.0) AS litres, "
        "greatest(litres_c0 + litres_c1 * (fl.n - 1 + step) + litres_c2 * power(fl.n - 1 + step, 2), 0.0) * price AS cost "
        "FROM fl JOIN fv USING (" + key + ") JOIN last USING (" + key + "), price, "
        "LATERAL (SELECT unnest(range(1, greatest(3, 12 - month(last.month)) + 1)) AS step)"
    )


UNIT_FORECASTS = _grouped_forecast("unit", "SELECT * FROM telemetry WHERE unit IS NOT NULL")
MODEL_FORECASTS = _grouped_forecast(
    "model", "SELECT telemetry.*, coalesce(f.model, 'HX-440') AS model FROM telemetry LEFT JOIN fleet f USING (unit)"
)
UNIT_DEVIATION_ALERTS = _with(
    TELEMETRY, SCOPED,
    "gh AS (SELECT unit, month, (row_number() OVER (PARTITION BY unit ORDER BY month) - 1)::INTEGER AS t, "
    + _r("litres / km * 100", 2) + " AS l100 FROM (SELECT unit, date_trunc('month', ts)::DATE AS month, sum(litres) AS litres, "
    "sum(km) AS km FROM telemetry WHERE unit IS NOT NULL AND ts IS NOT NULL AND km > 0 GROUP BY ALL))",
    f"fl AS ({_normal_fit('gh', 'l100', 'l100', 'unit')})",
    "sig AS (SELECT unit, stddev_pop(l100 - (l100_c0 + l100_c1 * t + l100_c2 * t * t)) AS sigma FROM gh JOIN fl USING (unit) GROUP BY unit)",
    "ev AS (SELECT unit, arg_max(month, month) AS eval_month, arg_max(l100, month) AS actual FROM ("
    + "SELECT unit, month, " + _r("sum(litres) / nullif(sum(km), 0) * 100", 2) + " AS l100 FROM scoped WHERE unit IS NOT NULL GROUP BY ALL) "
    "GROUP BY unit)",
    "earlier AS (SELECT gh.* FROM gh JOIN ev USING (unit) WHERE gh.month < ev.eval_month)",
    f"refit AS ({_normal_fit('earlier', 'l100', 'e', 'unit')})",
) + (
    "SELECT unit, eval_month, actual, p AS predicted, actual - p AS deviation, CASE WHEN p = 0 THEN 0.0 ELSE (actual - p) / p * 100 END AS pct, "
    "1.5 * sigma AS threshold, abs(actual - p) > 1.5 * sigma AS alert, CASE WHEN actual - p > 0 THEN 'above' ELSE 'below' END AS direction "
    "FROM (SELECT ev.*, least(greatest(e_c0 + e_c1 * refit.n + e_c2 * refit.n * refit.n, 0.0), 100.0) AS p, sigma "
    "FROM ev JOIN refit USING (unit) JOIN sig USING (unit) WHERE refit.n >= 3 AND ev.actual IS NOT NULL)"
)


TELEMETRY_STREAM_MONTHLY = _with(TELEMETRY) + (
    "SELECT unit, date_trunc('month', ts)::DATE AS month, count(*) AS readings, sum(litres) AS litres, sum(km) AS km, "
    f"{_r('sum(litres) / nullif(sum(km), 0) * 100', 2)} AS l100 FROM telemetry WHERE unit IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2"
)
SPEEDING_STREAM_EVENTS = INGEST_SPEED_EVENTS
REFRESH_ALL_FEEDS = _with(TELEMETRY, SPEED, TRIPS, LOADS, SCORES, REPAIRS, PURCHASES) + " UNION ALL ".join(
    f"SELECT '{name}' AS \"table\", count(*) AS n_rows FROM {table}"
    for name, table in (
        ("ingest_telemetry", "telemetry"),
        ("ingest_speed_events", "speed_events"),
        ("ingest_trips", "trips"),
        ("ingest_loads", "loads"),
        ("ingest_driving_scores", "scores"),
        ("ingest_repairs", "repairs"),
        ("ingest_fuel_purchases", "purchases"),
        ("fuel_price", "price"),
    )
)
UNIT_SCORECARD = _with(
    *_CHAIN, UNIT_TOTALS, REPAIRS, SCOPED_REPAIRS, SCOPED_TRIPS,
    "spend AS (SELECT unit, sum(amount) AS spend, count(*) AS repairs FROM scoped_repairs GROUP BY unit)",
    f"sev AS (SELECT unit, count(*) AS events, {_r('sum(excess)', 1)} AS severity FROM aligned_events GROUP BY unit)",
    f"rate AS (SELECT unit, {_r('(count(*) - sum(loaded)) / count(*) * 100', 1)} AS empty_pct FROM scoped_trips WHERE unit IS NOT NULL GROUP BY unit)",
) + (
    "SELECT i.unit, i.model, i.idx AS index, CASE WHEN i.idx >= 105 THEN 'efficient' WHEN i.idx >= 95 THEN 'normal' "
    "WHEN i.idx >= 85 THEN 'attention' ELSE 'critical' END AS class, u.l100, coalesce(sev.events, 0) AS events, "
    "coalesce(sev.severity, 0.0) AS severity, coalesce(spend.spend, 0.0) AS spend, coalesce(spend.repairs, 0) AS repairs, rate.empty_pct "
    "FROM indexed i LEFT JOIN unit_totals u USING (unit) LEFT JOIN sev USING (unit) LEFT JOIN spend USING (unit) LEFT JOIN rate USING (unit)"
)
UNIT_REPAIR_COST_PER_KM = _with(
    TELEMETRY, SCOPED, UNIT_TOTALS, REPAIRS, SCOPED_REPAIRS, FLEET,
    "u AS (SELECT ut.unit, coalesce(f.model, 'HX-440') AS model, ut.km, coalesce(s.spend, 0.0) AS spend, coalesce(s.repairs, 0) AS repairs "
    "FROM unit_totals ut LEFT JOIN (SELECT unit, sum(amount) AS spend, count(*) AS repairs FROM scoped_repairs GROUP BY unit) s USING (unit) "
    "LEFT JOIN fleet f USING (unit))",
) + (
    "SELECT unit, u.model, km, spend, repairs, spend * 1000 / nullif(km, 0) AS cost_per_1000km, "
    "m.ms * 1000 / nullif(m.mk, 0) AS model_cost_per_1000km FROM u JOIN (SELECT model, sum(spend) AS ms, sum(km) AS mk FROM u GROUP BY model) m USING (model)"
)


MONTHLY_INDEX_HISTORY = _with(
    TELEMETRY, SCOPED, SPEED, SCORES, TRIPS, LOADS, FLEET,
    "sk AS (SELECT month AS sm, * FROM scoped)",
    "ev_k AS (SELECT u.sm, e.unit, count(*) AS events, max(e.speed) AS max_speed, sum(e.excess) AS severity FROM speed_events e "
    "JOIN (SELECT DISTINCT sm, unit FROM sk WHERE unit IS NOT NULL) u ON e.unit = u.unit AND date_trunc('month', e.ts) = u.sm GROUP BY 1, 2)",
    "sc_k AS (SELECT m.sm, s.unit, avg(s.score::DECIMAL(38,9))::DOUBLE AS score FROM scores s JOIN (SELECT DISTINCT sm FROM sk) m ON s.month = m.sm GROUP BY 1, 2)",
    "common_k AS (SELECT DISTINCT sm, month FROM sk WHERE l100 > 0 AND month IN (SELECT month FROM loads))",
    "cmp_k AS (SELECT r.sm, r.unit, coalesce(t.tons, 0.0) AS tons, CASE WHEN coalesce(t.tons, 0.0) > 0 AND r.litres > 0 "
    "THEN coalesce(t.tons, 0.0) * r.km / r.litres END AS tonkm FROM "
    "(SELECT sm, unit, sum(km) AS km, sum(litres) AS litres FROM sk WHERE unit IS NOT NULL AND l100 > 0 AND (sm, month) IN (SELECT sm, month FROM common_k) GROUP BY 1, 2) r "
    "LEFT JOIN (SELECT c.sm, l.unit, sum(l.tons) AS tons FROM loads l JOIN common_k c ON l.month = c.month GROUP BY 1, 2) t USING (sm, unit))",
    "features AS (SELECT b.sm, b.unit, coalesce(f.model, 'HX-440') AS model, b.l100, b.km, coalesce(ev.severity, 0.0) AS severity, "
    "coalesce(cmp.tons, 0.0) AS tons, cmp.tonkm, sc.score FROM "
    "(SELECT sm, unit, avg(l100::DECIMAL(38,9))::DOUBLE AS l100, sum(km) AS km FROM sk WHERE unit IS NOT NULL AND l100 > 0 GROUP BY 1, 2) b "
    "LEFT JOIN ev_k ev USING (sm, unit) LEFT JOIN sc_k sc USING (sm, unit) LEFT JOIN cmp_k cmp USING (sm, unit) LEFT JOIN fleet f USING (unit))",
    f"""peer AS (
  SELECT sm, model, count(*) FILTER (WHERE tonkm > 0) AS pool_n,
         {_stats('tonkm', 'tk', 'tonkm > 0')},
         {_stats('l100', 'rest', 'NOT coalesce(tonkm > 0, false)')},
         {_stats('l100', 'fuel')}, {_stats('km', 'dist')}, {_stats('ln(1 + severity)', 'sev')}, {_stats('score', 'drv')}
  FROM features GROUP BY sm, model
)""",
    "flag AS (SELECT sm, coalesce(bool_or(score IS NOT NULL AND tons > 0), false) AS scored_load FROM features GROUP BY sm)",
    f"""scored AS (
  SELECT f.sm, f.unit, f.model, f.score IS NOT NULL AS has_score,
         CASE WHEN pool_n >= 2 AND coalesce(tonkm > 0, false) THEN {_peer('tonkm', 'tk', True, 0.10)}
              WHEN pool_n >= 2 THEN {_peer('l100', 'rest', False, 0.05)}
              ELSE {_peer('l100', 'fuel', False, 0.05)} END AS consumption_score,
         CASE WHEN f.score IS NOT NULL THEN {_peer('f.score', 'drv', True, 0.05)} ELSE 1.0 END AS driving_score,
         {_peer('km', 'dist', True, 0.05)} AS distance_score,
         {_peer('ln(1 + severity)', 'sev', False, 0.30)} AS speed_score,
         scored_load
  FROM features f JOIN peer USING (sm, model) JOIN flag USING (sm)
)""",
    f"indexed AS (SELECT *, coalesce({_r(_WEIGHTED, 1)}, 100.0) AS idx FROM scored)",
) + (
    "SELECT sm AS month, unit, model, idx AS index, CASE WHEN idx >= 105 THEN 'efficient' WHEN idx >= 95 THEN 'normal' "
    "WHEN idx >= 85 THEN 'attention' ELSE 'critical' END AS class FROM indexed"
)


FUEL_RECONCILIATION = _with(TELEMETRY).rstrip() + f""", receipts AS (
  SELECT DISTINCT receipt_id, {_key('plate')} AS unit, {_ts('purchase_date', _DAY_FIRST, 3, 2, 1, 5, 6, 8)} AS ts,
         {_money('volume')} AS volume, coalesce({_money('total')}, 0.0) AS total
  FROM fuel_card_log WHERE upper(trim(fuel_type)) IN ('G2', 'G3')
),
moves AS (
  SELECT unit, ts, volume AS bought, total AS spent, 0.0 AS burned FROM receipts WHERE ts IS NOT NULL AND volume > 0
  UNION ALL SELECT unit, ts, 0.0, 0.0, litres FROM telemetry WHERE ts IS NOT NULL
),
m AS (SELECT unit, date_trunc('month', ts)::DATE AS month, sum(bought) AS bought, sum(spent) AS spent, sum(burned) AS burned FROM moves GROUP BY ALL)
SELECT *, bought - burned AS gap,
       (SELECT sum(e.bought - e.burned) FROM m e WHERE e.unit IS NOT DISTINCT FROM m.unit AND e.month <= m.month) AS running_gap
FROM m"""
REPAIR_FUEL_EFFECT = _with(TELEMETRY, REPAIRS) + """, one AS (SELECT DISTINCT order_id, unit, ts::DATE AS day, amount FROM repairs WHERE ts IS NOT NULL),
sums AS (
  SELECT order_id, one.unit, day, amount,
         coalesce(sum(km) FILTER (t.ts::DATE < day), 0.0) AS bk, sum(litres) FILTER (t.ts::DATE < day) AS bl,
         coalesce(sum(km) FILTER (t.ts::DATE > day), 0.0) AS ak, sum(litres) FILTER (t.ts::DATE > day) AS al
  FROM one LEFT JOIN telemetry t ON t.unit = one.unit AND abs(date_diff('day', day, t.ts::DATE)) BETWEEN 1 AND 30
  GROUP BY ALL
)
SELECT order_id, unit, day, amount, bk, bl / nullif(bk, 0) * 100, ak, al / nullif(ak, 0) * 100,
       al / nullif(ak, 0) * 100 - bl / nullif(bk, 0) * 100
FROM sums"""
SPEEDING_FUEL_COST = _with(TELEMETRY, SPEED, PURCHASES) + """, marked AS (
  SELECT *, EXISTS (SELECT 1 FROM speed_events e WHERE e.unit = t.unit AND e.ts::DATE = t.ts::DATE) AS fast
  FROM telemetry t WHERE unit IS NOT NULL AND ts IS NOT NULL
),
u AS (
  SELECT unit, count(DISTINCT ts::DATE) FILTER (fast) AS fast_days, count(DISTINCT ts::DATE) FILTER (NOT fast) AS other_days,
         sum(km) FILTER (fast) AS fk, sum(litres) FILTER (fast) / nullif(sum(km) FILTER (fast), 0) * 100 AS fl,
         sum(km) FILTER (NOT fast) AS ok, sum(litres) FILTER (NOT fast) / nullif(sum(km) FILTER (NOT fast), 0) * 100 AS ol
  FROM marked GROUP BY unit
)
SELECT unit, fast_days, other_days, fk, fl, ol, (fl - ol) * fk / 100, (fl - ol) * fk / 100 * price FROM u, price WHERE fk > 0 AND ok > 0"""
YEARLY_FUEL_CHANGE = _with(TELEMETRY) + """, d AS (SELECT unit, year(ts) AS y, month(ts) AS m, km, litres FROM telemetry WHERE ts IS NOT NULL),
latest AS (SELECT max(y) AS y FROM d),
u AS (
  SELECT unit, coalesce(sum(km) FILTER (y < (FROM latest)), 0.0) AS kb, coalesce(sum(km) FILTER (y = (FROM latest)), 0.0) AS kn,
         coalesce(sum(litres) FILTER (y < (FROM latest)), 0.0) AS lb, coalesce(sum(litres) FILTER (y = (FROM latest)), 0.0) AS ln
  FROM d
  WHERE y >= (FROM latest) - 1 AND m IN (SELECT m FROM d WHERE y = (FROM latest)) AND m IN (SELECT m FROM d WHERE y = (FROM latest) - 1)
  GROUP BY unit
)
SELECT unit, kb, kn, lb, ln, ln - lb, CASE WHEN kb > 0 AND kn > 0 THEN (kn - kb) * lb / kb ELSE 0 END,
       CASE WHEN kb > 0 AND kn > 0 THEN ln - kn * lb / kb ELSE 0 END, CASE WHEN kb > 0 AND kn > 0 THEN 0 ELSE ln - lb END
FROM u"""
FORECAST_BACKTEST = _with(
    TELEMETRY, FLEET,
    """series AS (
  SELECT 'fleet' AS level, 'fleet' AS name, * FROM telemetry
  UNION ALL SELECT 'model', coalesce(f.model, 'HX-440'), t.* FROM telemetry t LEFT JOIN fleet f USING (unit)
  UNION ALL SELECT 'unit', unit, * FROM telemetry WHERE unit IS NOT NULL
)""",
    f"""months AS (
  SELECT level, name, month, row_number() OVER (PARTITION BY level, name ORDER BY month) - 1 AS t, {_r('litres / km * 100', 2)} AS l100
  FROM (SELECT level, name, date_trunc('month', ts)::DATE AS month, sum(litres) AS litres, sum(km) AS km
        FROM series WHERE ts IS NOT NULL AND km > 0 GROUP BY ALL)
)""",
    "known AS (SELECT a.level, a.name, a.month, a.l100 AS last_l100, b.t, b.l100 FROM months a JOIN months b ON a.level = b.level AND a.name = b.name AND b.t <= a.t WHERE a.t >= 2)",
    f"refits AS ({_normal_fit('known', 'l100', 'l100', 'level, name, month, last_l100')})",
    """tests AS (
  SELECT r.level, r.name, step::INTEGER AS step, last_l100 - m.l100 AS naive,
         least(greatest(l100_c0 + l100_c1 * (n - 1 + step) + l100_c2 * power(n - 1 + step, 2), 0.0), 100.0) - m.l100 AS error
  FROM refits r, range(1, 4) s(step), months m
  WHERE m.level = r.level AND m.name = r.name AND m.month = r.month + to_months(step::INTEGER)
)""",
) + "SELECT level, name, step, count(*), avg(abs(error)), avg(error), avg(abs(naive)) FROM tests GROUP BY ALL"


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL over the raw feeds."""
    return {
        "ingest_telemetry": INGEST_TELEMETRY,
        "ingest_speed_events": INGEST_SPEED_EVENTS,
        "ingest_trips": INGEST_TRIPS,
        "ingest_loads": INGEST_LOADS,
        "ingest_driving_scores": INGEST_DRIVING_SCORES,
        "ingest_repairs": INGEST_REPAIRS,
        "ingest_fuel_purchases": INGEST_FUEL_PURCHASES,
        "fuel_price": FUEL_PRICE,
        "scope_telemetry": SCOPE_TELEMETRY,
        "monthly_consumption": MONTHLY_CONSUMPTION,
        "monthly_history": MONTHLY_HISTORY,
        "fleet_kpis": FLEET_KPIS,
        "model_performance": MODEL_PERFORMANCE,
        "dashboard_cube": DASHBOARD_CUBE,
        "assign_model": ASSIGN_MODEL,
        "key_coverage": KEY_COVERAGE,
        "late_readings_report": LATE_READINGS_REPORT,
        "duplicate_rows_report": DUPLICATE_ROWS_REPORT,
        "empty_trip_rate": EMPTY_TRIP_RATE,
        "repair_spend": REPAIR_SPEND,
        "speed_severity": SPEED_SEVERITY,
        "speeding_kpis": SPEEDING_KPIS,
        "speeding_hotspots": SPEEDING_HOTSPOTS,
        "consumption_pivot": CONSUMPTION_PIVOT,
        "consumption_ranking": CONSUMPTION_RANKING,
        "monthly_productivity": MONTHLY_PRODUCTIVITY,
        "load_kpis": LOAD_KPIS,
        "month_over_month": MONTH_OVER_MONTH,
        "model_monthly_consumption": MODEL_MONTHLY_CONSUMPTION,
        "unit_monthly": UNIT_MONTHLY,
        "scope_repairs": SCOPE_REPAIRS,
        "key_audit": KEY_AUDIT,
        "productivity_ranking": PRODUCTIVITY_RANKING,
        "load_density": LOAD_DENSITY,
        "align_speed_events": ALIGN_SPEED_EVENTS,
        "align_driving_scores": ALIGN_DRIVING_SCORES,
        "scope_loads": SCOPE_LOADS,
        "geo_events": GEO_EVENTS,
        "grade_events": GRADE_EVENTS,
        "common_month_productivity": COMMON_MONTH_PRODUCTIVITY,
        "unit_features": UNIT_FEATURES,
        "peer_scores": PEER_SCORES,
        "efficiency_ranking": EFFICIENCY_RANKING,
        "unit_summary": UNIT_SUMMARY,
        "consumption_extremes": CONSUMPTION_EXTREMES,
        "class_counts": CLASS_COUNTS,
        "index_podium": INDEX_PODIUM,
        "unit_base_sheet": UNIT_BASE_SHEET,
        "peer_benchmarks": PEER_BENCHMARKS,
        "score_consumption_pairs": SCORE_CONSUMPTION_PAIRS,
        "score_consumption_fit": SCORE_CONSUMPTION_FIT,
        "missing_models": MISSING_MODELS,
        "load_pivot": LOAD_PIVOT,
        "load_productivity": LOAD_PRODUCTIVITY,
        "productivity_kpis": PRODUCTIVITY_KPIS,
        "repair_listing": REPAIR_LISTING,
        "repair_kpis": REPAIR_KPIS,
        "source_profile": SOURCE_PROFILE,
        "ingest_funnel": INGEST_FUNNEL,
        "scope_funnel": SCOPE_FUNNEL,
        "scope_facets": SCOPE_FACETS,
        "detect_speed_column": DETECT_SPEED_COLUMN,
        "fleet_monthly_cost": FLEET_MONTHLY_COST,
        "unit_vs_model_monthly": UNIT_VS_MODEL_MONTHLY,
        "trend_fit": TREND_FIT,
        "consumption_forecast": CONSUMPTION_FORECAST,
        "price_scenario_costs": PRICE_SCENARIO_COSTS,
        "forecast_bands": FORECAST_BANDS,
        "deviation_alert": DEVIATION_ALERT,
        "unit_forecasts": UNIT_FORECASTS,
        "model_forecasts": MODEL_FORECASTS,
        "unit_deviation_alerts": UNIT_DEVIATION_ALERTS,
        "telemetry_stream_monthly": TELEMETRY_STREAM_MONTHLY,
        "speeding_stream_events": SPEEDING_STREAM_EVENTS,
        "refresh_all_feeds": REFRESH_ALL_FEEDS,
        "unit_scorecard": UNIT_SCORECARD,
        "unit_repair_cost_per_km": UNIT_REPAIR_COST_PER_KM,
        "monthly_index_history": MONTHLY_INDEX_HISTORY,
        "fuel_reconciliation": FUEL_RECONCILIATION,
        "repair_fuel_effect": REPAIR_FUEL_EFFECT,
        "speeding_fuel_cost": SPEEDING_FUEL_COST,
        "yearly_fuel_change": YEARLY_FUEL_CHANGE,
        "forecast_backtest": FORECAST_BACKTEST,
    }
