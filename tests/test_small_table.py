"""The seven analyses on a seven-row table whose answers are worked out by hand."""

import pytest

from tremorlab.plans import exceedance, hazard, least_squares


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def rows_as_tuples(df):
    return [tuple(r) for r in df.collect()]


def assert_rows(actual, expected, tol=1e-6):
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(y, float) or y is None:
                assert close(x, y, tol), (a, e)
            else:
                assert x == y, (a, e)


def test_exceedance_ranking(small):
    assert_rows(rows_as_tuples(exceedance.exceedance_ranking(small)), [
        ("NORTE", 3, 2, 4, 0.833333, 1.2), ("ESTE", 1, 1, 1, 1.0, 1.0), ("SUR", 0, 1, 2, 0.0, None)])


def test_ols_global(small):
    assert_rows(rows_as_tuples(least_squares.ols_global(small)), [
        ("ALL", 0.589595, 0.916463, 0.205640, 0.644669, 7)])


def test_ols_by_department_keeps_unsolvable_groups(small):
    assert_rows(rows_as_tuples(least_squares.ols_by_department(small)), [
        ("ESTE", None, None, None, None, 1), ("NORTE", 0.1, 2.0, 3.0, 1.0, 4), ("SUR", None, None, None, None, 2)])


def test_hazard_model_first_step(spark, small):
    first = hazard.hazard_model(spark, small).orderBy("iteration").first()
    assert first["iteration"] == 1
    assert_rows([tuple(first)[1:]], [(-0.5, 7.0, 33.5, 0.025, -0.35, -1.675)])


def test_hazard_model_without_rows_stays_at_zero(spark):
    from reading_rows import record, records_df
    empty = records_df(spark, [record("NORTE", "20210101", None, None, 1.0, 1.0, 1.0)])
    history = hazard.hazard_model(spark, empty).collect()
    assert len(history) == 20
    assert all(tuple(r)[1:] == (0.0,) * 6 for r in history)
