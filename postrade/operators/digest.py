"""Order-free content digests and run comparison of published tables.

Each row is written in one canonical text form: JSON of its columns in name order,
nulls written out, times to the microsecond, -0.0 read as 0.0. A table-date's digest combines the row count
with two sums of 60-bit slices of the rows' SHA-256, so row order, files and
partitioning never matter while different multisets collide with negligible
chance. ``compare_runs`` counts each distinct row in both runs, rows being told apart by
their whole SHA-256.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postrade.sources import fs
from postrade.sources.sinks import TABLE_ORDER


def canonical_row(df: DataFrame, exclude: tuple[str, ...] = ("trade_date",)) -> Column:
    cols = []
    for f in sorted(df.schema.fields, key=lambda f: f.name):
        if f.name in exclude:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = c + F.lit(0.0)
        cols.append(c.alias(f.name))
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    options = {"ignoreNullFields": "false", "timestampFormat": micros + "XXX", "timestampNTZFormat": micros}
    return F.to_json(F.struct(*cols), options)


def _published(spark: SparkSession, root: str) -> list[tuple[str, DataFrame]]:
    out = []
    for table in TABLE_ORDER:
        path = f"{root}/{table}"
        if fs.exists(spark, path):
            out.append((table, spark.read.parquet(path)))
    return out


def table_digest(spark: SparkSession, root: str) -> DataFrame:
    """(trade_date, table_name, rows, digest) for every published table and date."""
    parts = []
    for table, df in _published(spark, root):
        h = F.sha2(canonical_row(df), 256)
        slice_a = F.conv(F.substring(h, 1, 15), 16, 10).cast("decimal(38,0)")
        slice_b = F.conv(F.substring(h, 16, 15), 16, 10).cast("decimal(38,0)")
        parts.append(
            df.groupBy("trade_date")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(slice_a).alias("a"),
                F.sum(slice_b).alias("b"),
            )
            .select(
                "trade_date",
                F.lit(table).alias("table_name"),
                "rows",
                F.concat_ws(":", F.col("rows").cast("string"), F.col("a").cast("string"), F.col("b").cast("string")).alias("digest"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "trade_date date, table_name string, rows bigint, digest string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_runs(spark: SparkSession, root_a: str, root_b: str) -> DataFrame:
    """Per date and table: row counts in each run and whether the multisets are equal.

    A row crosses the network as its 32-byte SHA-256, not as text.
    """
    report = "trade_date date, table_name string, rows_a bigint, rows_b bigint, same boolean"
    sides = [
        df.select(
            "trade_date",
            F.lit(TABLE_ORDER.index(table)).cast("byte").alias("table"),
            F.unhex(F.sha2(canonical_row(df), 256)).alias("row"),
            F.lit(in_a).alias("in_a"),
        )
        for root, in_a in ((root_a, True), (root_b, False))
        for table, df in _published(spark, root)
    ]
    if not sides:
        return spark.createDataFrame([], report)
    per_row = reduce(DataFrame.unionByName, sides).groupBy("trade_date", "table", "row").agg(
        F.count_if("in_a").alias("na"), F.count_if(~F.col("in_a")).alias("nb")
    )
    name = F.element_at(F.array(*map(F.lit, TABLE_ORDER)), F.col("table") + 1)
    return per_row.groupBy("trade_date", "table").agg(
        F.sum("na").alias("rows_a"), F.sum("nb").alias("rows_b"), (F.count_if(F.col("na") != F.col("nb")) == 0).alias("same")
    ).select("trade_date", name.alias("table_name"), "rows_a", "rows_b", "same")
