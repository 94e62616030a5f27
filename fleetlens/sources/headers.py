"""Map the varying headers of spreadsheet exports onto each feed's fixed column names.

Exports are typed by people and renamed between versions, so a feed's
columns are found by keyword rules on the trimmed, upper-cased header text
(accents are not folded). A rule is a list of alternatives; an alternative
is a tuple of tests that must all hold. Tests are ``("~", text)`` (header
contains text), ``("=", text)`` (header equals text) and ``("^", text)``
(header starts with text).

Telemetry and speed headers each take the first rule that matches them, and
the leftmost header wins a column. Trip, score and repair columns take the
leftmost header matching their rule. Only header names are inspected; the
data is never read here.
"""

from __future__ import annotations

from fleetlens.sources.feeds import RAW_SCHEMAS

Rule = list[tuple[tuple[str, str], ...]]


def _any(*texts: str, op: str = "~") -> Rule:
    return [((op, t),) for t in texts]


# Header keywords of each feed, in the order the rules are tried (values of the exports' Spanish headers).
TELEMETRY_RULES: dict[str, Rule] = {
    "plate": _any("DOMINIO", "PATENTE"),
    "litres": _any("LITROS", "CONSUMID"),
    "distance": [(("~", "DISTANCIA"),), (("=", "KM"),), (("~", "KILOMETR"),)],
    "brand": _any("MARCA"),
    "tag": _any("TAG"),
    "reading_date": _any("FECHA", "DATE"),
    "l100": _any("L/100", "CONSUMO C"),
    "engine_time": [(("~", "TIEMPO"), ("~", "MOTOR"))],
    "company": _any("EMPRESA"),
}
SPEED_RULES: dict[str, Rule] = {
    "unit": [(("=", "MOVIL"),), (("~", "PATENTE"),), (("~", "DOMINIO"),)],
    "event_type": _any("TIPO DE EVENTO", "TIPO", op="="),
    "event_time": _any("FECHA"),
    "speed": _any("VELOC", op="^"),
    "severity": _any("GRAVEDAD"),
    "latitude": _any("LATITUD", "LAT", op="="),
    "longitude": _any("LONGITUD", "LON", "LNG", "LONG", op="="),
    "location": [(("=", "UBICACION"),), (("~", "DIRECC"),)],
}
TRIP_RULES: dict[str, Rule] = {
    "units": _any("UNID"),
    "delivered_kg": [(("~", "PESO"), ("~", "ENTREGAD"))],
    "trip_date": _any("FECHA"),
    "status": _any("ESTADO"),
}
SCORE_RULES: dict[str, Rule] = {
    "month": _any("MES"),
    "plate": _any("DOMINIO", "MATRÍCULA", "MATRICULA", "PATENTE", "VEHICULO", "VEHÍCULO", "UNIDAD", "MOVIL", "MÓVIL"),
    "general_score": _any("SCORE GENERAL", "SCORE_GENERAL", "SCOREGENERAL"),
}
REPAIR_RULES: dict[str, Rule] = {
    "plate": _any("PATENTE", "DOMINIO", "MOVIL", "MÓVIL", "UNIDAD", "INTERNO"),
    "repair_date": _any("FECHA", "DATE"),
    "amount": _any("IMPORTE", "MONTO", "COSTO", "GASTO", "TOTAL", "PRECIO", "VALOR"),
    "detail": _any("DESCRIP", "DETALLE", "CONCEPTO", "TIPO", "TRABAJO", "ARREGLO", "REPARAC", "OBSERV"),
}

# Rules per feed, whether each header takes its first matching rule, and required columns.
FEED_RULES = {
    "fuel_readings": (TELEMETRY_RULES, True, ("plate", "reading_date", "distance", "litres")),
    "speed_alerts": (SPEED_RULES, True, ("unit", "event_time")),
    "route_sheets": (TRIP_RULES, False, ("units", "delivered_kg", "trip_date")),
    "score_sheets": (SCORE_RULES, False, ("plate", "general_score")),
    "repair_orders": (REPAIR_RULES, False, ("plate", "amount")),
}


def _test(header: str, op: str, text: str) -> bool:
    if op == "~":
        return text in header
    if op == "=":
        return header == text
    return header.startswith(text)


def _matches(header: str, rule: Rule) -> bool:
    return any(all(_test(header, op, text) for op, text in alt) for alt in rule)


def resolve_headers(headers: list[str], feed: str) -> dict[str, str]:
    """Map each fixed column name of ``feed`` to the header that provides it."""
    return {name: headers[at] for name, at in resolve_positions(headers, feed).items()}


def resolve_positions(headers: list[str], feed: str) -> dict[str, int]:
    """Map each fixed column name of ``feed`` to the position of its header; absent columns have none.

    Positions tell repeated headers apart. A header that is a fixed name itself stands for it.
    """
    rules, header_first, required = FEED_RULES[feed]
    norm = [h.strip().upper() for h in headers]
    canonical = set(RAW_SCHEMAS[feed].fieldNames())
    found: dict[str, int] = {}
    for i, h in enumerate(headers):
        if h in canonical:
            found.setdefault(h, i)
    others = [(i, n) for i, n in enumerate(norm) if headers[i] not in canonical]
    if header_first:
        for i, n in others:
            target = next((t for t, rule in rules.items() if _matches(n, rule)), None)
            if target is not None:
                found.setdefault(target, i)
    else:
        for target, rule in rules.items():
            at = next((i for i, n in others if _matches(n, rule)), None)
            if at is not None:
                found.setdefault(target, at)
    if feed == "score_sheets" and headers:
        found.setdefault("month", 0)
    missing = [c for c in required if c not in found]
    if missing:
        raise ValueError(f"{feed}: no header found for {', '.join(missing)} among {headers}")
    return found
