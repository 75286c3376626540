"""Delivered CSV lines: splitting, trimming, per-analysis validity and report files."""

import os

import pytest
from pyspark.sql import functions as F

from tremorlab.plans import quality, reports
from tremorlab.sources.lines import RULES, drop_headers, failure_reason, numbered_lines, parse_fields

HEADER = ("FECHA_CORTE,ID_REGISTRO,DEPARTAMENTO,PROVINCIA,DISTRITO,FECHA_EVENTO,HORA_EVENTO,CODIGO_ESTACION,"
          "LAT_ESTACION,LON_ESTACION,ACEL_MAX_VERTICAL,ACEL_MAX_NORTE-SUR,ACEL_MAX_ESTE-OESTE")
VALID = "20250401,1,LIMA,P,D,20210110,120000,S1,-12.0,-77.0,0.3,0.25,0.1"


def variant(**changes):
    fields = VALID.split(",")
    for index, value in changes.items():
        fields[int(index[1:])] = value
    return ",".join(fields)


# Each delivered line changes one thing in a valid row; the verdict of each analysis is
# True (kept) or the first failing reason.
CASES = [
    ("valid", VALID, {"mean": True, "exceedance": True, "trend": True, "ols_global": True, "hazard": True}),
    ("twelve fields", ",".join(VALID.split(",")[:12]),
     {"mean": "short", "exceedance": "short", "trend": "short", "hazard": "short"}),
    ("fourteen fields", VALID + ",extra", {"mean": True, "exceedance": True, "hazard": True}),
    ("vertical is text", variant(f10="abc"), {"mean": "number", "exceedance": True, "trend": True,
                                             "hazard": True, "ols_global": "number"}),
    ("north-south is text", variant(f11="abc"), {"mean": "number", "exceedance": "number", "hazard": "number"}),
    ("latitude is text", variant(f8="abc"), {"mean": True, "exceedance": True, "hazard": "number"}),
    ("six-character date", variant(f5="202101"), {"mean": True, "exceedance": "date", "trend": True}),
    ("impossible day", variant(f5="20210230"), {"mean": True, "exceedance": True, "trend": True}),
    ("empty date", variant(f5=""), {"mean": True, "exceedance": "date", "trend": "date", "hazard": True}),
    ("spaces and tabs", variant(f11=" \t0.25\t "), {"mean": True, "exceedance": True}),
    ("NaN", variant(f11="NaN"), {"mean": "number", "exceedance": "number"}),
    ("Infinity", variant(f12="Infinity"), {"mean": "number", "hazard": "number"}),
    ("empty department", variant(f2="  "), {"mean": "department", "ols_global": True, "hazard": True}),
    ("carriage return", VALID + "\r", {"mean": True, "hazard": True}),
    ("quoted district with a comma", '20250401,1,LIMA,P,"A, B",20210110,120000,S1,-12.0,-77.0,0.3,0.25,0.1',
     {"mean": True, "exceedance": "date", "hazard": "number"}),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [(name, i + 2, line) for i, (name, line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    split = parse_fields(drop_headers(lines))
    cols = [failure_reason(RULES[a]).alias(a) for a in RULES]
    return {r["file_name"]: r.asDict() for r in split.select("file_name", *cols).collect()}


@pytest.mark.parametrize("name,line,expected", CASES, ids=[c[0] for c in CASES])
def test_line_verdicts(verdicts, name, line, expected):
    got = verdicts[name]
    for analysis, verdict in expected.items():
        assert got[analysis] == (None if verdict is True else verdict), (analysis, got)


def test_headers_and_blank_lines_are_not_considered(spark):
    lines = spark.createDataFrame([("f", 1, HEADER), ("f", 2, VALID), ("f", 3, "   "), ("f", 4, ""),
                                   ("f", 5, HEADER)], "file_name string, line_no int, line string")
    assert [r["line_no"] for r in drop_headers(lines).collect()] == [2]


def test_parse_record_lines_types_and_keeps_text(spark):
    lines = spark.createDataFrame([("f", 2, variant(f2=" lima\t", f10="1e-3", f11="abc")),
                                   ("f", 3, "a,b")], "file_name string, line_no int, line string")
    got = {r["line_no"]: r for r in quality.parse_record_lines(lines).collect()}
    assert got[2]["department"] == "lima" and got[2]["acc_vertical"] == 0.001 and got[2]["acc_ns"] is None
    assert got[2]["n_fields"] == 13
    assert got[3]["n_fields"] == 2 and got[3]["department"] is None


def test_numbered_lines_from_whole_files(spark):
    files = spark.createDataFrame([("/x/entrega_1.csv", "h\nl1\n\nl3\n")], "file_path string, value string")
    got = [(r["file_name"], r["line_no"], r["line"]) for r in numbered_lines(files).collect()]
    assert got == [("entrega_1.csv", 1, "h"), ("entrega_1.csv", 2, "l1"), ("entrega_1.csv", 3, ""),
                   ("entrega_1.csv", 4, "l3")]


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def test_mean_report_file_and_existing_folder(spark, scratch):
    src = f"{scratch}/deliveries_mean"
    write_csv(src, "entrega_a.csv", [HEADER, VALID, variant(f10="0.1", f11="0.2", f12="0.0078125"), ""])
    write_csv(src, "entrega_b.csv", [variant(f2="SUR", f10="abc")])
    out = f"{scratch}/mean_report"
    result = reports.department_mean_report(spark, src, out)
    assert [(r[0], round(r[1], 6)) for r in result.collect()] == [("LIMA", 0.2)]
    text = open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read()
    assert text.splitlines() == ["DEPARTAMENTO\tProm_ACEL_VERT\tProm_ACEL_NS\tProm_ACEL_EO",
                                 "LIMA\t0.200000\t0.225000\t0.053906"]
    with pytest.raises(Exception):
        reports.department_mean_report(spark, src, out)


def test_strict_median_fails_on_a_bad_line_of_the_department(spark, scratch):
    src = f"{scratch}/deliveries_median"
    write_csv(src, "entrega.csv", [HEADER, VALID, variant(f11="abc"), variant(f2="SUR", f11="abc")])
    with pytest.raises(Exception, match="invalid delivered line"):
        reports.yearly_median_report(spark, src, f"{scratch}/median_strict", dept="lima")
    assert not os.path.exists(f"{scratch}/median_strict")
    result = reports.yearly_median_report(spark, src, f"{scratch}/median_lenient", dept="lima", strict=False)
    assert [tuple(r) for r in result.collect()] == [(2021, 0.3, 0.25, 0.1)]


def test_exceedance_report_prints_inf_and_three_decimals(spark, scratch):
    src = f"{scratch}/deliveries_rank"
    write_csv(src, "entrega.csv", [HEADER, VALID, variant(f11="0.1", f5="20220101"), variant(f2="SUR", f11="0.1")])
    out = f"{scratch}/rank_report"
    reports.exceedance_ranking_report(spark, src, out)
    text = open([os.path.join(f"{out}/report", f) for f in os.listdir(f"{out}/report")
                 if f.startswith("part-")][0]).read().splitlines()
    assert text == ["DEPARTAMENTO\tExcedencias\tAnios\tEventos\tRate_anual\tT_ret_anios",
                    "LIMA\t1\t2\t2\t0.500000\t2.000",
                    "SUR\t0\t1\t1\t0.000000\tINF"]
    assert os.path.isdir(f"{out}/years") and os.path.isdir(f"{out}/rates")


def test_ols_report_prints_na_for_unsolvable_groups(spark, scratch):
    src = f"{scratch}/deliveries_ols"
    write_csv(src, "entrega.csv", [HEADER, VALID])
    out = f"{scratch}/ols_report"
    reports.ols_report(spark, src, out, mode="dept")
    text = open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read().splitlines()
    assert text == ["KEY\tbeta0\tbeta1(NS)\tbeta2(EO)\tR2\tn", "LIMA\tNA\tNA\tNA\tNA\t1"]


def test_hazard_report_keeps_first_line_of_headerless_file(spark, scratch):
    src = f"{scratch}/deliveries_hazard"
    write_csv(src, "entrega.csv", [VALID, variant(f8="abc")])
    out = f"{scratch}/hazard_report"
    history = reports.hazard_model_report(spark, src, out)
    assert history.count() == 20
    first = history.orderBy("iteration").first()
    assert first["grad0"] == pytest.approx(0.5 - 1.0)
    rejected = spark.read.parquet(f"{out}/rejected").collect()
    assert [r["reason"] for r in rejected] == ["number"]
    assert spark.read.parquet(f"{out}/final").first()["iteration"] == 20


def test_validation_counts_add_up(spark):
    rows = [(c[0], i + 2, c[1]) for i, c in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    summary = quality.validation_summary(lines).groupBy("analysis").agg(F.sum("n_lines").alias("t")).collect()
    assert {r["t"] for r in summary} == {len(CASES)}


def test_hazard_report_numbers_rejected_lines_when_files_are_read_whole(spark, scratch):
    src = f"{scratch}/deliveries_hazard_numbered"
    write_csv(src, "entrega.csv", [HEADER, VALID, variant(f9="x"), VALID])
    out = f"{scratch}/hazard_report_numbered"
    reports.hazard_model_report(spark, src, out, fmt="files")
    rejected = [(r["file_name"], r["line_no"], r["reason"]) for r in spark.read.parquet(f"{out}/rejected").collect()]
    assert rejected == [("entrega.csv", 3, "number")]


def test_text_reports_keep_their_header_without_rows(spark, scratch):
    from tremorlab.plans import exceedance, least_squares
    from tremorlab.sources.tables import RECORDS_SCHEMA
    empty = spark.createDataFrame([], RECORDS_SCHEMA)
    ranking = reports.exceedance_report_text(spark, exceedance.exceedance_ranking(empty), f"{scratch}/empty_rank")
    assert [tuple(r) for r in ranking.collect()] == [
        (1, "DEPARTAMENTO\tExcedencias\tAnios\tEventos\tRate_anual\tT_ret_anios")]
    fit = reports.ols_report_text(spark, least_squares.ols_by_department(empty), f"{scratch}/empty_ols")
    assert [r["line"] for r in fit.collect()] == ["KEY\tbeta0\tbeta1(NS)\tbeta2(EO)\tR2\tn"]
    written = [f for f in os.listdir(f"{scratch}/empty_ols") if f.startswith("part-")]
    assert len(written) == 1


def test_ols_text_prints_negative_zero_by_sign(spark):
    fit = spark.createDataFrame([("A", -1e-9, 2.0, None, 0.5, 4)],
                                "group_key string, beta0 double, beta1 double, beta2 double, r2 double, n long")
    line = reports.ols_report_text(spark, fit).collect()[1]["line"]
    assert line == "A\t-0.000000\t2.000000\tNA\t0.500000\t4"
