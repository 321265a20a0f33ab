"""Reading published days back, with the declared schemas.

Two layouts are understood: the partitioned layout written by ``publish_days`` and
the day-folder layout ``<root>/YYYY-MM-DD/{orders.jsonl, trades.jsonl, positions.csv,
pnl.csv, meta.json}``. Only dates with a manifest are read; others are skipped.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postrade import schemas
from postrade.sources import fs
from postrade.sources.sinks import DAY_FILES, MANIFEST, line_numbers, manifest_dates

_DAY_FOLDER = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def read_days(
    spark: SparkSession, root: str, table: str, first, last
) -> DataFrame:
    """Rows of ``table`` for trade dates ``first`` to ``last`` inclusive."""
    first, last = _as_date(first), _as_date(last)
    schema = schemas.DAY_TABLES[table]
    if fs.exists(spark, f"{root}/{table}") or fs.exists(spark, f"{root}/{MANIFEST}"):
        dates = sorted(d for d in manifest_dates(spark, root) if first <= d <= last)
        if not dates or not fs.exists(spark, f"{root}/{table}"):
            return spark.createDataFrame([], schema)
        return (
            spark.read.schema(schema)
            .parquet(f"{root}/{table}")
            .filter(F.col("trade_date").isin(*dates))
            .select(*schema.fieldNames())
        )
    return _read_day_folders(spark, root, table, first, last)


def _read_csv_by_name(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Rows of CSV files whose headers may differ: columns go by name, absent ones are
    null, and a file without columns has no rows. Files with one header are read together,
    and the driver sees one header line for each file."""
    lines = spark.read.text(paths).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line")
    )
    by_header: dict[str, list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():
        if r.header.strip(' ,"'):
            by_header.setdefault(r.header, []).append(r.file)
    parts = []
    for header, files in sorted(by_header.items()):
        names = next(csv.reader([header]))
        # Read as text under the file's own names, then cast.
        found = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.schema(found).option("header", "true").option("escape", '"').csv(files)
        parts.append(
            rows.select(
                *[
                    (F.col(f"`{f.name}`") if f.name in names else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in schema.fields
                    if f.name != "trade_date"
                ],
                F.col("_metadata"),
            )
        )
    if not parts:
        empty = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "trade_date")
        return spark.createDataFrame([], f"{empty}, _metadata struct<file_path string>")
    return reduce(DataFrame.unionAll, parts)


def day_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the day folders under ``root``, in order."""
    return [name for name in fs.list_dir_names(spark, root) if _DAY_FOLDER.match(name)]


def _read_day_folders(spark: SparkSession, root: str, table: str, first: dt.date, last: dt.date) -> DataFrame:
    days = [
        name
        for name in day_folders(spark, root)
        if first <= dt.date.fromisoformat(name) <= last and fs.exists(spark, f"{root}/{name}/meta.json")
    ]
    return read_folders(spark, root, table, days)


def read_folders(spark: SparkSession, root: str, table: str, names: list[str], numbered: bool = True) -> DataFrame:
    """Rows of ``table`` in the given day folders, those without its file left out.

    Orders and trades without a seq take their line number, unless ``numbered`` is false.
    Only files with such rows are numbered, since that takes a shuffle of all their rows.
    """
    schema = schemas.DAY_TABLES[table]
    days = [name for name in names if fs.exists(spark, f"{root}/{name}/{DAY_FILES[table]}")]
    if not days:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{name}/{DAY_FILES[table]}" for name in days]
    folder_date = F.to_date(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    )
    if DAY_FILES[table].endswith(".jsonl"):
        raw = spark.read.schema(schemas.without(schema, "trade_date")).json(paths)
        out = raw.withColumn("_folder_date", folder_date)
        file = F.col("_metadata.file_path")
        # The driver sees one name for each file without seqs.
        bare = [r.file for r in raw.where("seq IS NULL").select(file.alias("file")).distinct().collect()] if numbered else []
        if bare:
            lines = line_numbers(out.where(file.isin(bare)), file, "_line")
            lines = lines.withColumn("seq", F.coalesce("seq", "_line")).drop("_line")
            out = out.where(~file.isin(bare)).unionByName(lines)
    else:
        out = _read_csv_by_name(spark, paths, schema).withColumn("_folder_date", folder_date)
    out = out.withColumn("trade_date", F.col("_folder_date"))
    return out.select(*schema.fieldNames())
