"""Column transforms, field projection, strict validation and report formatting on small tables."""

import os

import pytest
from pyspark.sql import functions as F

from tremorlab.functions.fmt import format_report
from tremorlab.functions.peaks import (
    with_absolute_peak,
    with_horizontal_peak,
    with_probability,
    with_threshold_flag,
    with_year,
    with_year_month,
)
from tremorlab.sources.lines import project_fields, read_readings, require_valid


def test_column_transforms(spark):
    df = spark.createDataFrame([("20210315", -0.5, 0.2), ("2021", 0.3, -0.9)], "event_date string, ns double, ew double")
    out = with_year_month(with_year(df))
    out = with_absolute_peak(with_horizontal_peak(out, "ns", "ew"), "ns", "ew")
    out = with_threshold_flag(with_threshold_flag(out, "h", 0.2, True, "e"), "a", 0.2, False, "z")
    rows = [tuple(r) for r in out.select("year", "year_month", "h", "a", "e", "z").collect()]
    assert rows == [(2021, 202103, 0.2, 0.5, 1, 1), (2021, None, 0.3, 0.9, 1, 1)]
    text_year = with_year(df, as_text=True).select("year").first()[0]
    assert text_year == "2021"


def test_with_probability(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "x1 double, x2 double")
    p = with_probability(df, ["x1", "x2"], [0.5, -1.0, 0.25]).first()["probability"]
    assert p == pytest.approx(1 / (1 + 2.718281828459045 ** 0.0))


def test_project_fields_by_position(spark):
    lines = spark.createDataFrame([("a, b ,1.5,x",), ("only",)], "line string")
    split = lines.withColumn("_f", F.split("line", ","))
    got = [tuple(r) for r in project_fields(split, {"second": 1}, {"third": 2, "fourth": 3}).collect()]
    assert got == [(4, "b", 1.5, None), (1, None, None, None)]


def test_require_valid_names_the_line(spark):
    df = spark.createDataFrame([("good", 1), ("bad line", 0)], "line string, ok int")
    assert require_valid(df, F.col("ok") == 5).count() == 2
    with pytest.raises(Exception, match="bad line"):
        require_valid(df, F.col("ok") == 0).collect()


def test_read_readings_from_a_folder(spark, scratch):
    folder = f"{scratch}/read_readings"
    os.makedirs(folder)
    with open(f"{folder}/entrega.csv", "w", encoding="utf-8") as f:
        f.write("FECHA_CORTE,A,DEPARTAMENTO\n1,2,LIMA,x,x,20210101,x,S1,-12,-77,0.1,0.2,0.3\n")
    rows = read_readings(spark, folder).collect()
    assert len(rows) == 1 and rows[0]["department"] == "LIMA" and rows[0]["acc_ew"] == 0.3


def test_format_report_keeps_values_and_prints_sentinels(spark):
    df = spark.createDataFrame([("A", 3, 0.0078125, None)], "k string, n long, rate double, period double")
    row = format_report(df, {"rate": 6, "period": 3}, {"period": "INF"}, integers=("n",)).first()
    assert row["line"] == "A\t3\t0.007813\tINF"
    assert row["rate"] == 0.0078125


def test_great_circle_distance(spark):
    from tremorlab.plans.quality import great_circle_km
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (-12.0, -77.0, -12.0, -77.0), (0.0, 0.0, 0.0, 180.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(111.195, abs=0.01)
    assert got[1] == 0.0
    assert got[2] == pytest.approx(3.141592653589793 * 6371.0088, rel=1e-12)
