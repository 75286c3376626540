"""Physical plans: no Python in the analyses, pruned scans, partial aggregation before every shuffle."""

import os
import re

import pytest

from tremorlab import jobs

ANALYSES = [
    "mean_by_department", "stddev_by_department", "exceedance_ranking", "trend_ranking", "ols_global",
    "ols_by_department", "department_year_profile", "exceedance_threshold_sweep", "label_rule_comparison",
    "monthly_exceedance_rate_trend", "department_month_coverage", "regression_moments", "validation_summary",
    "parse_record_lines", "horizontal_peaks", "station_summary", "peak_quantiles_by_department",
    "exceedance_report_text", "ols_department_report_text",
]


def plan_text(spark, df):
    return spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", ANALYSES)
def test_no_python_in_plan(spark, tables, name):
    text = plan_text(spark, getattr(jobs, name)(spark, tables))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas", text)


def test_scan_reads_only_needed_columns(spark, tables):
    text = plan_text(spark, jobs.mean_by_department(spark, tables))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["acc_ew", "acc_ns", "acc_vertical", "department"]
    assert "IsNotNull(acc_vertical)" in text


@pytest.mark.parametrize("name", ["mean_by_department", "exceedance_ranking", "ols_by_department", "trend_ranking"])
def test_every_exchange_follows_a_partial_aggregate(spark, tables, name):
    text = plan_text(spark, getattr(jobs, name)(spark, tables))
    tree = text.split("\n\n")[0]
    lines = [l.strip(" +-:") for l in tree.splitlines()]
    for above, below in zip(lines, lines[1:]):
        if above.startswith("Exchange") and not below.startswith("Exchange"):
            assert below.startswith(("HashAggregate", "ObjectHashAggregate", "SortAggregate", "Project")), tree


def test_ranking_shuffles_only_aggregates_and_the_final_sort(spark, tables):
    text = plan_text(spark, jobs.exceedance_ranking(spark, tables))
    tree = text.split("\n\n")[0]
    exchanges = [line.strip(" +-:") for line in tree.splitlines() if "Exchange" in line]
    assert len(exchanges) == 3, tree
    assert text.count("hashpartitioning") == 2 and text.count("rangepartitioning") == 1
