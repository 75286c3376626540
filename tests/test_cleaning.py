"""Cleaned readings, re-sent files and models in force on small rows with known answers."""

import datetime
import math
import random

from pyspark.sql import functions as F

from reading_rows import record, records_df
from tremorlab.plans.cleaning import clean_readings, resent_files
from tremorlab.plans.exceedance import exceedance_rollup
from tremorlab.plans.hazard import readings_with_model_in_force
from tremorlab.sources.tables import LINES_SCHEMA, MODEL_COEFS_SCHEMA, STATIONS_SCHEMA

NAN = float("nan")


def at(day, hour=0):
    return datetime.datetime(2025, 1, day, hour)


def test_copies_are_merged_column_by_column(spark):
    stations = spark.createDataFrame([("S1", "lima", "P", "D", -12.0, -77.0, None, "RA", datetime.date(2018, 1, 1), None)], STATIONS_SCHEMA)
    rows = [
        record(" ñuñoa\t", "20210101", 1.0, 2.0, 0.1, 0.2, 0.3, 1, "S9", at(1)),
        record(None, "20210230", None, NAN, 0.4, float("inf"), None, 1, "S9", at(2)),
        record("AB", "20210102", 5.0, None, 0.5, None, None, 1, "S9", at(2)),
        record(" ", "2021-01-01", None, None, None, None, None, 2, "S1", at(1)),
    ]
    got = {r["record_id"]: tuple(r)[1:] for r in clean_readings(records_df(spark, rows + rows[:1]), stations).collect()}
    assert got == {
        1: ("AB", datetime.date(2021, 1, 2), "S9", 5.0, 2.0, 0.5, 0.2, 0.3, 4),
        2: ("LIMA", None, "S1", -12.0, -77.0, None, None, None, 1),
    }


def by_comparing_all_files(files):
    out = {}
    for name, (arrived, lines) in files.items():
        own = [x.strip("".join(map(chr, range(33)))) for x in lines if "FECHA_CORTE" not in x]
        own = [x for x in own if x]
        held = lambda other: {x.strip("".join(map(chr, range(33)))) for x in files[other][1] if "FECHA_CORTE" not in x}
        earlier = [(files[o][0], o) for o in files if files[o][0] < arrived and set(own) <= held(o)]
        if own and earlier:
            out[name] = (min(earlier)[1], len(own))
    return out


def test_resent_files_match_comparing_all_files(spark):
    draw = random.Random(6)
    files = {"headers only": (at(1), ["FECHA_CORTE,x", " "]), "headers later": (at(9), ["FECHA_CORTE,x", ""])}
    for i in range(80):
        lines = draw.choices([f"line {k}" for k in range(12)], k=draw.choice([1, 2, 4, 9, 30]))
        files[f"f{i:02d}"] = (at(draw.randrange(1, 12)), [draw.choice(["", "\t", " "]) + x + draw.choice(["", "\r"]) for x in lines] + draw.choice([[], [""], ["a FECHA_CORTE"]]))
    rows = [(name, arrived, i + 1, line) for name, (arrived, lines) in files.items() for i, line in enumerate(lines)]
    got = {r["file_name"]: (r["original_file"], r["n_lines"]) for r in resent_files(spark.createDataFrame(rows, LINES_SCHEMA).repartition(5)).collect()}
    want = by_comparing_all_files(files)
    assert got == want and 20 < len(want) < 80


def test_model_in_force_is_the_one_saved_last_before_loading(spark):
    saved = [("a", 1, 0.1, 0.0, 1.0, 0.0, None, None, None, at(3, 12)), ("b", 1, 0.1, -1e6, 0.0, 0.0, None, None, None, at(3, 12)),
             ("a", 2, 0.1, 1e6, 0.0, 0.0, None, None, None, at(5)), ("a", 3, 0.1, 0.0, 1.0, 0.0, None, None, None, at(20))]
    coefs = spark.createDataFrame(saved, MODEL_COEFS_SCHEMA)
    cases = {1: at(1), 2: at(3, 12), 3: at(3, 13), 4: at(4), 5: at(5), 6: at(5, 1), 7: at(19), 8: at(30)}
    rows = [record("X", "20210101", 2.0, 0.0, 0.0, -0.3, 0.1, i, "S", t) for i, t in cases.items()]
    rows += [record("X", "20210101", None, 0.0, 0.0, NAN, 0.1, 9, "S", at(30)), rows[0]]
    got = sorted(tuple(r) for r in readings_with_model_in_force(records_df(spark, rows), coefs).collect())
    logistic = 1 / (1 + math.exp(-2.0))
    none = (None, None, None, 1)
    assert got == [(1, *none), (1, *none), (2, *none), (3, "b", 1, 0.0, 1), (4, "b", 1, 0.0, 1), (5, "b", 1, 0.0, 1),
                   (6, "a", 2, 1.0, 1), (7, "a", 2, 1.0, 1), (8, "a", 3, logistic, 1), (9, "a", 3, None, None)]


def test_rollup_levels_add_up(spark, data_dir):
    records = spark.read.parquet(f"{data_dir}/sf0.001/accel_records.parquet")
    levels = exceedance_rollup(records).groupBy("level").agg(F.sum("exceedances"), F.sum("n_readings")).collect()
    assert len(levels) == 4 and len({tuple(r)[1:] for r in levels}) == 1
    assert exceedance_rollup(records.where("false")).collect() == []
