"""Taking over day folders that another run or an older system wrote.

A folder ``<root>/YYYY-MM-DD/`` holds orders.jsonl, trades.jsonl, positions.csv, pnl.csv and
meta.json with the number of rows of each. Folders whose files match their meta.json are
published like any settled day. Others are moved, as they are, to ``<root>/rejected/``, where
someone can look at them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postrade import ENGINE_VERSION, schemas
from postrade.functions.money import exact_sum
from postrade.sources import fs, published, sinks

REJECTED = "rejected"


def _promised_rows(spark: SparkSession, folders: str, names: list[str]) -> dict[tuple[str, str], int]:
    """Row counts by folder and table that the meta.json files state."""
    paths = [f"{folders}/{name}/meta.json" for name in names if fs.exists(spark, f"{folders}/{name}/meta.json")]
    if not paths:
        return {}
    meta = spark.read.schema(schemas.without(schemas.MANIFEST, "trade_date", "written_at")).option("multiLine", "true").json(paths)
    day = F.regexp_extract("_metadata.file_path", r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/meta[.]json", 1)
    return {
        (r["day"], table): r["rows"][table]
        for r in meta.select(day.alias("day"), "rows").collect()
        if r["rows"] is not None
        for table in sinks.TABLE_ORDER
    }


def import_day_folders(
    spark: SparkSession, folders: str, root: str, overwrite: bool = False, engine_version: str = ENGINE_VERSION
) -> DataFrame:
    """Check the day folders under ``folders`` and publish the sound ones under ``root``.

    Columns are found by name in any order; absent ones read as null and unknown ones are
    ignored. A day is accepted when all five files exist and every file has as many rows as
    meta.json says. Returns for each folder the rows found in each file (null without the
    file), ``accepted``, and the realised P&L of the positions published for it.
    """
    names = published.day_folders(spark, folders)
    promised = _promised_rows(spark, folders, names)
    found: dict[tuple[str, str], int] = {}
    for table in sinks.TABLE_ORDER:
        found |= {(name, table): 0 for name in names if fs.exists(spark, f"{folders}/{name}/{sinks.DAY_FILES[table]}")}
        counts = published.read_folders(spark, folders, table, names, numbered=False).groupBy("trade_date").count()
        found |= {(r["trade_date"].isoformat(), table): r["count"] for r in counts.collect()}
    accepted = {name for name in names if all(found.get((name, t)) is not None and found[name, t] == promised.get((name, t)) for t in sinks.TABLE_ORDER)}

    dates = [dt.date.fromisoformat(name) for name in names if name in accepted]
    sinks.begin_publish(spark, root, dates, sinks.TABLE_ORDER, overwrite)
    if dates:
        for table in sinks.TABLE_ORDER:
            rows = published.read_folders(spark, folders, table, sorted(accepted))
            # A file holds one date, so its rows go straight into that date's partition.
            sinks.write_table(spark, rows, root, table, dates)
        sinks.finish_publish(spark, root, dates, None, engine_version)
    for name in names:
        if name not in accepted:
            fs.rename(spark, f"{folders}/{name}", fs.unused(spark, f"{folders}/{REJECTED}/{name}"))

    rows = [(dt.date.fromisoformat(name), *(found.get((name, t)) for t in sinks.TABLE_ORDER), name in accepted) for name in names]
    report = spark.createDataFrame(rows, "trade_date date, orders bigint, trades bigint, positions bigint, pnl bigint, accepted boolean")
    if not dates:
        return report.withColumn("realised_pnl", F.lit(None).cast("double"))
    positions = published.read_days(spark, root, "positions", dates[0], dates[-1])
    gains = positions.groupBy("trade_date").agg(exact_sum(F.col("realised_pnl")).alias("gain"))
    gain = F.when(F.col("accepted"), F.coalesce("gain", F.lit(0.0)))
    return report.join(gains, "trade_date", "left").withColumn("realised_pnl", gain).drop("gain")
