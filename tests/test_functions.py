"""Column rules on small hand-built rows, including odd and dirty ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import dates as D
from fleetlens.functions import text as X
from fleetlens.functions.numeric import round_even


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_plate_key(spark):
    # Made-up plates with the dirt the exports carry: case, padding, dashes, tab, zero-width space.
    raw = ["ab123cd", " AB 123 CD ", "AB-123-CD", "AB\t123CD", "AB​123CD", "-", "", None]
    got = [r[0] for r in one_col(spark, raw).select(X.plate_key(F.col("v"))).collect()]
    assert got == ["AB123CD"] * 5 + [None, None, None]


def test_export_numbers_read_dots_as_thousands(spark):
    raw = ["1.234,5", "31,25", "12.5", "n/d", "-", "#¡VALOR!", "", None, "0,0"]
    got = [r[0] for r in one_col(spark, raw).select(X.number_or_zero(F.col("v"))).collect()]
    assert got == [1234.5, 31.25, 125.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_speed_numbers(spark):
    raw = ["95", "95,4", "95.4", "n/a", "12d", "nan", "", "-3461.23", "-34,61234", None]
    got = [r[0] for r in one_col(spark, raw).select(X.number_comma_aware(F.col("v"))).collect()]
    assert got == [95.0, 95.4, 95.4, None, None, None, None, -3461.23, -34.61234, None]


def test_money(spark):
    raw = ["$ 1.234,50", "1234,50", "1234.50", "$ 1,234.50", "A CONFIRMAR", "0", "1.234.567", "-15.000,00", "1.234"]
    got = [r[0] for r in one_col(spark, raw).select(X.money(F.col("v"))).collect()]
    assert got == [1234.5, 1234.5, 1234.5, 1.2345, None, 0.0, None, -15000.0, 1.234]


def test_score_number(spark):
    raw = ["8,5", "8.5", "8,5 pts", "n/a", "8/10", "-", ""]
    got = [r[0] for r in one_col(spark, raw).select(X.score_number(F.col("v"))).collect()]
    assert got == [8.5, 8.5, 8.5, None, 810.0, None, None]


def test_code_points(spark):
    got = one_col(spark, ["A ", "A​"]).select(X.code_points(F.col("v"))).collect()
    assert [r[0] for r in got] == ["0041 0020", "0041 200B"]


@pytest.mark.parametrize(
    "text,layouts,expected",
    [
        ("26/04/2025 16:00", D.TELEMETRY_LAYOUTS, dt.datetime(2025, 4, 26, 16, 0)),
        ("1/6/2025", D.TELEMETRY_LAYOUTS, dt.datetime(2025, 6, 1)),
        ("12/02/2024 02:17:27", D.TELEMETRY_LAYOUTS, dt.datetime(2024, 2, 12, 2, 17, 27)),
        ("2024-01-01 00:48:59", D.TELEMETRY_LAYOUTS, dt.datetime(2024, 1, 1, 0, 48, 59)),
        ("31/02/2025", D.TELEMETRY_LAYOUTS, None),
        ("2025-13-01", D.TELEMETRY_LAYOUTS, None),
        ("--", D.TELEMETRY_LAYOUTS, None),
        ("sin fecha", D.TELEMETRY_LAYOUTS, None),
        ("2025-08-21", D.SPEED_LAYOUTS, dt.datetime(2025, 8, 21)),
        ("21/08/2025", D.SPEED_LAYOUTS, None),
        ("06/27/2024", D.TRIP_LAYOUTS, dt.datetime(2024, 6, 27)),
        ("27/06/2024", D.TRIP_LAYOUTS, None),
        ("14/06/2025 00:00", D.REPAIR_LAYOUTS, dt.datetime(2025, 6, 14)),
        ("2024-07", D.SCORE_MONTH_LAYOUTS, dt.datetime(2024, 7, 1)),
        ("01/13/2025", D.SCORE_MONTH_LAYOUTS, dt.datetime(2025, 1, 13)),
        ("06/11/2024", D.SCORE_MONTH_LAYOUTS, dt.datetime(2024, 11, 6)),
        ("Total", D.SCORE_MONTH_LAYOUTS, None),
    ],
)
def test_dates(spark, text, layouts, expected):
    df = one_col(spark, [text])
    assert df.select(D.parse_timestamp(F.col("v"), layouts)).collect()[0][0] == expected
    assert D.with_timestamp(df, "v", "ts", layouts).select("ts").collect()[0][0] == expected


def test_round_half_even_scaled(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (2.5,), (-0.04,), (None,)], "x double")
    got = [r[0] for r in df.select(round_even(F.col("x"), 2)).collect()]
    assert got[:2] == [1.01, 0.12]
    assert got[4] is None
    assert [r[0] for r in df.select(round_even(F.col("x"), 0)).collect()][2] == 2.0


def test_header_rules_map_spanish_exports():
    from fleetlens.sources.headers import resolve_headers

    # Made-up header lines in the styles the exports use.
    tel = resolve_headers(["Dominio", "Fecha", "Distancia", "Litros", "L/100km", "Marca", "Empresa", "Tiempo Motor", "Tag"], "fuel_readings")
    assert tel == {
        "plate": "Dominio", "reading_date": "Fecha", "distance": "Distancia", "litres": "Litros", "l100": "L/100km",
        "brand": "Marca", "company": "Empresa", "engine_time": "Tiempo Motor", "tag": "Tag",
    }
    assert resolve_headers(["KM", "Patente", "Consumido", "Date"], "fuel_readings")["distance"] == "KM"
    speed = resolve_headers(["Movil", "Fecha del evento", "Latitud", "Longitud", "Ubicacion", "Tipo de evento", "Gravedad", "velocidad"], "speed_alerts")
    assert (speed["unit"], speed["event_type"], speed["speed"], speed["latitude"]) == ("Movil", "Tipo de evento", "velocidad", "Latitud")
    trips = resolve_headers(["Hoja", "Unidades", "Fecha", "Peso Entregado", "Estado"], "route_sheets")
    assert (trips["units"], trips["delivered_kg"], trips["status"]) == ("Unidades", "Peso Entregado", "Estado")
    scores = resolve_headers(["Periodo", "Matrícula", "Score General"], "score_sheets")
    assert (scores["month"], scores["plate"], scores["general_score"]) == ("Periodo", "Matrícula", "Score General")
    with pytest.raises(ValueError):
        resolve_headers(["Fecha", "Importe"], "repair_orders")


def test_csv_export_reads_like_parquet(spark, data_dir, tmp_path):
    from fleetlens.sources import ingest as I
    from fleetlens.sources.feeds import read_feed

    src = spark.read.parquet(str(data_dir / "sf0.001" / "fuel_readings.parquet"))
    renamed = src.select(
        F.col("plate").alias("Dominio"), F.col("reading_date").alias("Fecha"), F.col("distance").alias("Distancia"),
        F.col("litres").alias("Litros"), F.col("l100").alias("L/100km"), F.col("brand").alias("Marca"),
        F.col("company").alias("Empresa"), F.col("tag").alias("Tag"), F.col("engine_time").alias("Tiempo Motor"),
        F.date_format("exported_at", "yyyy-MM-dd HH:mm:ss").alias("exported_at"),
    )
    renamed.coalesce(1).write.option("header", True).csv(str(tmp_path / "fuel_readings.csv"))
    from_csv = I.clean_telemetry(read_feed(spark, str(tmp_path), "fuel_readings", fmt="csv"))
    from_parquet = I.clean_telemetry(read_feed(spark, str(data_dir / "sf0.001"), "fuel_readings"))
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_keep_rows_drops_rows_whose_condition_is_false_or_null(spark):
    from fleetlens.functions.rows import keep_rows

    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (4, "d")], "x int, s string")
    kept = keep_rows(df, lambda c: (c("x") > 1) & c("s").isNotNull())
    assert kept.columns == ["x", "s"]
    assert sorted(tuple(r) for r in kept.collect()) == [(4, "d")]


def test_exports_of_several_layouts_are_read_by_header(spark, tmp_path):
    from fleetlens.plans.context import FleetData

    # Made-up exports: swapped columns, a repeated header, no ratio, no company, line breaks and quotes.
    folder = tmp_path / "fuel_readings.csv"
    folder.mkdir()
    (folder / "a.csv").write_text('Dominio,Fecha,Litros,KM,L/100,Empresa,Marca\nAB1,01/02/2025,30,100,31,NORTEVIA,"A ""x"",\n b "\nAB9,01/02/2025,1,1,1,Other,M\n')
    (folder / "b.csv").write_text("KM,Litros,Litros,Patente,FECHA,Empresa\n200,50,7,ab-2,2025-02-03,Transcal SA\n0,5,7,ab-2,,Transcal SA\n")
    (folder / "c.csv").write_text("﻿patente,fecha,km,litros,consumo c/100\nAB3,05/02/2025,10,4,40\n")
    got = {tuple(r)[:1] + tuple(r)[2:] for r in FleetData(spark, str(tmp_path), fmt="csv").telemetry.collect()}
    assert got == {
        ("AB1", 100.0, 30.0, 31.0, 'A "x",\n b ', "NORTEVIA"),
        ("AB2", 200.0, 50.0, 25.0, None, "Transcal SA"),
        ("AB2", 0.0, 5.0, None, None, "Transcal SA"),
        ("AB3", 10.0, 4.0, 40.0, None, None),
    }


def test_speed_column_with_unknown_header_is_found_by_its_values(spark):
    from fleetlens.sources import ingest as I

    # Made-up alerts.
    alerts = spark.createDataFrame(
        [("AB1", "01/02/2025 10:00", "1", "2", "x", "k", "g", "7", "120"), ("AB1", "01/02/2025 11:00", "1", "2", "x", "k", "g", None, "60,5")],
        ["unit", "event_time", "latitude", "longitude", "location", "event_type", "severity", "remark", "dato.9"],
    )
    assert [r.speed for r in I.clean_unlabelled_alerts(alerts).collect()] == [120.0]
    assert I.clean_unlabelled_alerts(alerts.drop("dato.9")).count() == 0
