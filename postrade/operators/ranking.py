"""Row numbers within large groups without sending a group to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, group: list[str], time: str, tie: str, name: str = "rank") -> DataFrame:
    """Adds ``name``: the 1-based position of each row within ``group`` by ``time``, then
    ``tie``, which is unique among rows of one time.

    Rows are numbered within each time, after as many rows as all earlier times hold.
    The numbering depends on the rows alone, not on how they are partitioned.
    """
    counts = df.groupBy(*group, time).agg(F.count(F.lit(1)).alias("_n"))
    until = Window.partitionBy(*group).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    before = counts.select(*group, time, (F.sum("_n").over(until) - F.col("_n")).alias("_before"))
    local = F.row_number().over(Window.partitionBy(*group, time).orderBy(tie))
    return (
        df.withColumn("_local", local)
        .join(before, [*group, time])
        .withColumn(name, (F.col("_before") + F.col("_local")).cast("bigint"))
        .select(*df.columns, name)
    )
