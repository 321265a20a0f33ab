"""Publishing settled days.

Layout under an output root::

    <root>/<table>/trade_date=YYYY-MM-DD/part-*.parquet   orders, trades, positions, pnl
    <root>/manifest/trade_date=YYYY-MM-DD/part-*.json     one manifest record per date

A date is complete exactly when its manifest exists. Publishing checks the target
dates first and refuses existing ones unless ``overwrite``; when overwriting, it
withdraws the dates' manifests before touching any table, replaces only the
partitions of the dates being written (an emptied table's partition included) and
writes each date's manifest last. Dates not written are never touched.

The day-folder export writes the same data as ``<root>/YYYY-MM-DD/`` holding
``orders.jsonl``, ``trades.jsonl``, ``positions.csv``, ``pnl.csv`` and ``meta.json``.
Each of these is a Spark output folder of part files; reading the folder (or
concatenating its parts in name order) gives the file's lines in order.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postrade import ENGINE_VERSION, schemas
from postrade.sources import fs

MANIFEST = "manifest"
TABLE_ORDER = ["orders", "trades", "positions", "pnl"]


def partition_path(root: str, table: str, date: dt.date) -> str:
    return f"{root}/{table}/trade_date={date.isoformat()}"


def dates_of(frames: list[DataFrame]) -> list[dt.date]:
    """Distinct trade dates across the inputs (a calendar's worth of values)."""
    union = None
    for df in frames:
        d = df.select("trade_date").distinct()
        union = d if union is None else union.unionByName(d)
    if union is None:
        return []
    return sorted(r["trade_date"] for r in union.distinct().collect() if r["trade_date"] is not None)


def published_dates(spark: SparkSession, root: str, tables: list[str]) -> set[dt.date]:
    """Dates for which any of ``tables`` (or the manifest) holds a partition."""
    found: set[dt.date] = set()
    for table in tables + [MANIFEST]:
        for name in fs.list_dir_names(spark, f"{root}/{table}"):
            if name.startswith("trade_date="):
                found.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return found


def manifest_dates(spark: SparkSession, root: str) -> set[dt.date]:
    """Dates whose manifest holds a record, i.e. complete dates."""
    if not fs.exists(spark, f"{root}/{MANIFEST}"):
        return set()
    m = spark.read.schema(schemas.MANIFEST).json(f"{root}/{MANIFEST}")
    return {r["trade_date"] for r in m.select("trade_date").distinct().collect()}


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# Emptying many dates' folders is many tiny Spark jobs; they run this many at a time.
PARALLEL_SMALL_WRITES = 8


def _empty_existing(spark: SparkSession, paths: list[str], schema: T.StructType, fmt: str) -> None:
    """Replace each of ``paths`` that exists with an empty folder of ``schema`` in
    format ``fmt``; returns once all are done, and raises the first failure."""

    def empty(path: str) -> None:
        if fs.exists(spark, path):
            _empty(spark, schema).write.mode("overwrite").format(fmt).save(path)

    with ThreadPoolExecutor(max_workers=PARALLEL_SMALL_WRITES) as pool:
        list(pool.map(empty, paths))


def begin_publish(
    spark: SparkSession, root: str, dates: list[dt.date], tables: list[str], overwrite: bool
) -> None:
    """Refuse existing dates unless overwriting; when overwriting, withdraw manifests."""
    clash = sorted(published_dates(spark, root, tables) & set(dates))
    if clash and not overwrite:
        raise FileExistsError(
            f"dates published before stay as they are unless overwrite is set: {', '.join(d.isoformat() for d in clash)} in {root}"
        )
    manifest_fields = schemas.without(schemas.MANIFEST, "trade_date")
    _empty_existing(spark, [partition_path(root, MANIFEST, d) for d in clash], manifest_fields, "json")


def write_table(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    table: str,
    dates: list[dt.date],
    cluster_by: list[str] | None = None,
) -> None:
    """Replace the given dates' partitions of ``table`` with ``df``'s rows.

    Existing partitions of those dates are first replaced by empty ones (so a date
    that now has no rows ends up empty), then one dynamic-overwrite write replaces
    the partitions that receive rows. Other dates are never touched.

    With ``cluster_by``, rows are range-partitioned on (trade_date, *cluster_by)
    first, so each task writes a contiguous slice of one or two dates: about one
    file per task instead of one per task and date, and a large date still spreads
    over many tasks.
    """
    fields = schemas.without(df.schema, "trade_date")
    _empty_existing(spark, [partition_path(root, table, d) for d in dates], fields, "parquet")
    wanted = df.filter(F.col("trade_date").isin(*dates)) if dates else df.limit(0)
    if cluster_by is not None:
        wanted = wanted.repartitionByRange("trade_date", *cluster_by)
    (
        wanted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(f"{root}/{table}")
    )


def table_counts(spark: SparkSession, root: str, tables: list[str], dates: list[dt.date]) -> DataFrame:
    """(trade_date, table_name, rows) for the given dates, read from what was written."""
    parts: list[DataFrame] = []
    for table in tables:
        path = f"{root}/{table}"
        if not fs.exists(spark, path):
            continue
        reader = spark.read.schema(schemas.DAY_TABLES[table]) if table in schemas.DAY_TABLES else spark.read
        parts.append(
            reader.parquet(path)
            .filter(F.col("trade_date").isin(*dates))
            .groupBy("trade_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(table))
        )
    # One job for all tables: the per-date counts are a calendar's worth of rows.
    union = None
    for p in parts:
        union = p if union is None else union.unionByName(p)
    collected = union.collect() if union is not None else []
    counted = {(r["trade_date"], r["table_name"]): r["rows"] for r in collected}
    rows = [(d, t, int(counted.get((d, t), 0))) for d in dates for t in tables]
    return spark.createDataFrame(rows, "trade_date date, table_name string, rows bigint")


def day_manifest(counts: DataFrame, seed: int | None, engine_version: str = ENGINE_VERSION) -> DataFrame:
    """One manifest record per date from (trade_date, table_name, rows) counts."""
    wide = counts.groupBy("trade_date").pivot("table_name", TABLE_ORDER).agg(F.sum("rows"))
    zero = F.lit(0).cast("bigint")
    return wide.select(
        "trade_date",
        F.struct(*[F.coalesce(F.col(t).cast("bigint"), zero).alias(t) for t in TABLE_ORDER]).alias("rows"),
        F.lit(seed).cast("bigint").alias("seed"),
        F.lit(engine_version).alias("engine_version"),
        F.current_timestamp().alias("written_at"),
    )


def finish_publish(
    spark: SparkSession,
    root: str,
    dates: list[dt.date],
    seed: int | None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Write each date's manifest, after all of its tables; returns the counts."""
    counts = table_counts(spark, root, TABLE_ORDER, dates)
    if dates:
        (
            day_manifest(counts, seed, engine_version)
            .coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("trade_date")
            .json(f"{root}/{MANIFEST}")
        )
    return counts


def publish_days(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    overwrite: bool = False,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Publish ``tables`` (orders, trades, positions, pnl) for every date they hold.

    Returns (trade_date, table_name, rows) for every written date and table.
    """
    names = [t for t in TABLE_ORDER if t in tables]
    dates = dates_of([tables[t] for t in names])
    begin_publish(spark, root, dates, names, overwrite)
    for t in names:
        write_table(spark, tables[t], root, t, dates)
    counts = finish_publish(spark, root, dates, seed, engine_version)
    return counts.filter(F.col("table_name").isin(*names))


# ---------------------------------------------------------------- text formats


def iso_timestamp(c: Column) -> Column:
    """ISO-8601 without zone: seconds always, microseconds only when non-zero."""
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(
        F.date_trunc("second", c).cast("timestamp_ntz") == c, whole
    ).otherwise(F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def _jsonl_ready(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(iso_timestamp(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_jsonl(df: DataFrame, folder: str, partitions: int | None = None, copies: bool = False) -> None:
    """One JSON object per row under ``folder/trade_date=…/``, lines in seq order.

    Every column is a key in the input's column order, trade_date included; nulls are
    written out. Rows are range-partitioned on (trade_date, seq), so each date's part
    files hold consecutive seq ranges and their names sort in seq order. With ``copies``,
    rows may have been sent several times and are written once; this takes no shuffle of
    its own.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.withColumn("_day", F.col("trade_date")).repartitionByRange(n, "_day", "seq")
    if copies:
        ranged = ranged.distinct()
    (
        _jsonl_ready(ranged.sortWithinPartitions("_day", "seq"))
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
        .partitionBy("_day")
        .json(folder)
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """One CSV file with a header per date under ``folder/trade_date=…/``.

    Nulls are empty fields; text holding a comma or quote is quoted, quotes doubled.
    """
    ready = df.withColumn("_day", F.col("trade_date"))
    (
        ready.repartition("_day")
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .partitionBy("_day")
        .csv(folder)
    )


def line_numbers(df: DataFrame, group: Column, name: str = "line") -> DataFrame:
    """1-based line number of each record within ``group``, in file order.

    ``df`` must be a fresh file scan. A file split is read in order by one task, so
    records are numbered within their split, and each split is offset by the
    records of the same group in earlier files and splits.
    """
    tagged = df.select(
        "*",
        group.alias("_grp"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    split = ["_grp", "_file", "_block"]
    local = tagged.withColumn("_local", F.row_number().over(Window.partitionBy(*split).orderBy("_mid")))
    counts = tagged.groupBy(*split).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_grp").orderBy("_file", "_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*split, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, split, "inner")
        .withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
        .drop("_grp", "_file", "_block", "_mid", "_local", "_off")
    )


def read_jsonl_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines written by ``write_jsonl``: trade_date, line within the date, seq, text."""
    text = spark.read.text(folder)
    day = F.to_date(F.regexp_extract(F.col("_metadata.file_path"), r"_day=([0-9-]+)", 1))
    numbered = line_numbers(text, day, "line").withColumn(
        "trade_date", F.to_date(F.get_json_object("value", "$.trade_date"))
    )
    return numbered.select(
        "trade_date",
        "line",
        F.get_json_object("value", "$.seq").cast("bigint").alias("seq"),
        F.col("value").alias("json"),
    )


def read_csv_rows(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .csv(folder)
        .drop("_day")
    )


# ---------------------------------------------------------------- day folders

DAY_FILES = {
    "orders": "orders.jsonl",
    "trades": "trades.jsonl",
    "positions": "positions.csv",
    "pnl": "pnl.csv",
}


def export_day_folders(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    seed: int | None = None,
    overwrite: bool = False,
    engine_version: str = ENGINE_VERSION,
    copies: bool = False,
) -> DataFrame:
    """Write ``<root>/YYYY-MM-DD/`` folders; returns (trade_date, file_name, rows).

    Each table is written once for all dates into a scratch folder under ``root``,
    then each date's output is moved into its day folder; meta.json comes last. With
    ``overwrite``, what a day folder held before is moved to ``<root>/_replaced-…/``,
    where it stays until someone deletes it. With ``copies``, orders and trades may hold
    rows sent several times; each is written once.
    """
    dates = dates_of(list(tables.values()))
    existing = [d for d in dates if fs.exists(spark, f"{root}/{d.isoformat()}")]
    if existing and not overwrite:
        raise FileExistsError(
            f"day folders exist under {root} for {', '.join(d.isoformat() for d in existing)}; pass overwrite to replace them"
        )
    replaced = f"{root}/_replaced-{uuid.uuid4().hex}"
    scratch = f"{root}/_export-{uuid.uuid4().hex}"
    counts: dict[tuple[dt.date, str], int] = {}
    for table in TABLE_ORDER:
        df = tables[table]
        out = f"{scratch}/{table}"
        if DAY_FILES[table].endswith(".jsonl"):
            write_jsonl(df, out, copies=copies)
            # The lines written are counted, so the table isn't worked out again.
            day = F.to_date(F.regexp_extract("_metadata.file_path", r"/_day=([0-9-]+)/", 1))
            written = spark.read.text(out).groupBy(day.alias("trade_date"))
        else:
            write_csv(df, out)
            written = df.groupBy("trade_date")
        for r in written.count().collect():
            counts[(r["trade_date"], DAY_FILES[table])] = int(r["count"])
    manifest_counts = spark.createDataFrame(
        [(d, t, counts.get((d, DAY_FILES[t]), 0)) for d in dates for t in TABLE_ORDER],
        "trade_date date, table_name string, rows bigint",
    )
    manifest = day_manifest(manifest_counts, seed, engine_version)
    for d in dates:
        day = f"{root}/{d.isoformat()}"
        if fs.exists(spark, day):
            # The folder goes as a whole, so a half-replaced day has no manifest.
            fs.rename(spark, day, f"{replaced}/{d.isoformat()}")
        for table in TABLE_ORDER:
            src = f"{scratch}/{table}/_day={d.isoformat()}"
            dst = f"{day}/{DAY_FILES[table]}"
            if fs.exists(spark, src):
                fs.rename(spark, src, dst)
            else:
                empty = _empty(spark, tables[table].schema)
                if DAY_FILES[table].endswith(".jsonl"):
                    empty.write.mode("overwrite").json(dst)
                else:
                    empty.write.mode("overwrite").option("header", "true").csv(dst)
    for d in dates:
        manifest.filter(F.col("trade_date") == F.lit(d)).coalesce(1).write.mode("overwrite").json(
            f"{root}/{d.isoformat()}/meta.json"
        )
    fs.remove_own_folder(spark, scratch)
    rows = [(d, DAY_FILES[t], counts.get((d, DAY_FILES[t]), 0)) for d in dates for t in TABLE_ORDER]
    rows += [(d, "meta.json", 1) for d in dates]
    return spark.createDataFrame(rows, "trade_date date, file_name string, rows bigint")
