"""Bounded samples of each class of rows, chosen by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def lowest_hashes(rows: DataFrame, group: str, hashed: str, count: int) -> DataFrame:
    """The ``count`` rows of each group with the lowest value in the column ``hashed``.

    Each group is first cut down in PARTS parts, so the task that makes the
    final choice gets at most PARTS * ``count`` rows, however many tasks read them.
    """
    for columns in ([group, F.pmod(hashed, F.lit(PARTS))], [group]):
        order = Window.partitionBy(*columns).orderBy(hashed)
        rows = rows.withColumn("__place", F.row_number().over(order)).where(F.col("__place") <= count).drop("__place")
    return rows
