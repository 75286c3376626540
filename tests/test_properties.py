"""Properties: results do not depend on partitioning, counts add up, medians are members of their group."""

import os
from pyspark.sql import functions as F
from tremorlab.plans import exceedance
from tremorlab.plans.readings import HORIZONTAL, drop_invalid
from tremorlab.sources.tables import read_records


def rounded_rows(df, digits=9):
    return sorted(tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_yearly_counts_add_up_to_valid_rows(spark, data_dir):
    records = read_records(spark, os.path.join(data_dir, "odd"))
    yearly = exceedance.department_year_exceedances(records)
    valid = drop_invalid(records, measures=HORIZONTAL, date="min8").count()
    assert yearly.agg(F.sum("n_readings")).first()[0] == valid
