"""Tab-separated reports: numbered text lines with one header, written as one file.

Reports are written from finished, aggregated tables (one row per group), so
collapsing them into one output file moves only a handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def report_lines(spark: SparkSession, df: DataFrame, header: Sequence[str], cells: Sequence[Column],
                 order: Sequence[Column]) -> DataFrame:
    """(line_no, line): the header as line 1, then one tab-joined line per row in ``order``.

    The header is present even when ``df`` is empty.
    """
    numbered = df.select(
        (F.row_number().over(Window.orderBy(*order)) + 1).cast("int").alias("line_no"),
        F.concat_ws("\t", *cells).alias("line"),
    )
    head = spark.createDataFrame([(1, "\t".join(header))], "line_no int, line string")
    return head.unionByName(numbered)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write numbered lines as one text file in a new folder (fails if the folder exists)."""
    lines.coalesce(1).sortWithinPartitions("line_no").select("line").write.mode("errorifexists").text(path)


def write_report(spark: SparkSession, formatted: DataFrame, path: str | None, header: Sequence[str],
                 order: Sequence[Column]) -> DataFrame:
    """Number the ``line`` column of a formatted report under one header line and write it as one file.

    Returns the numbered lines; with ``path`` None nothing is written.
    """
    lines = report_lines(spark, formatted, header, [F.col("line")], order)
    if path is not None:
        write_lines(lines, path)
    return lines.orderBy("line_no")
