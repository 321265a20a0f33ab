"""Settling days: orders and quotes in, published trades, positions and P&L out.

The run is staged through the published tables themselves: orders are written,
trades are filled from them and written, positions are folded from the written
trades, and P&L from the written positions and trades. Each stage reads the
previous one back, which cuts the lineage (a lost executor never replays earlier
stages) and lets every stage be checked by the next. Each date's manifest is
written last, so a date with a manifest is always whole.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postrade import ENGINE_VERSION, schemas
from postrade.functions import orders as fo
from postrade.functions.money import exact_sum
from postrade.operators import fills, ledger, valuation
from postrade.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, release_lookups, sized_lookup
from postrade.sources import sinks
from postrade.sources.tables import ORDER_KEY

_DATE_ARG = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def parse_trade_date(text: str) -> dt.date:
    """A trade date given as text: four-digit year, one- or two-digit month and day."""
    m = _DATE_ARG.fullmatch(text or "")
    if not m:
        raise ValueError(f"invalid trade date {text!r}: expected YYYY-MM-DD")
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError as e:
        raise ValueError(f"invalid trade date {text!r}: {e}") from None


def desk_spine(orders: DataFrame) -> DataFrame:
    """Every (trade_date, desk) seen in the orders, null desks booked to the default."""
    return orders.select("trade_date", fo.desk_or_default().alias("desk_id")).distinct()


def settled_pnl(trades: DataFrame, positions: DataFrame, marks: DataFrame, spine: DataFrame) -> DataFrame:
    """P&L per (trade_date, desk) of the spine, zero rows where a desk had no trade."""
    snap = valuation.pnl_snapshot(trades, positions, marks)
    zero = F.lit(0.0)
    out = spine.join(snap, ["trade_date", "desk_id"], "full")
    return out.select(
        "trade_date",
        "desk_id",
        *[
            F.coalesce(F.col(c), F.lit(0).cast("bigint") if c == "num_positions" else zero).alias(c)
            for c in valuation.PNL_COLUMNS[2:]
        ],
    )


def day_summary(orders: DataFrame, trades: DataFrame, pnl: DataFrame) -> DataFrame:
    """One row per date of the orders: order and trade counts, P&L sums over desks."""
    n_orders = orders.groupBy("trade_date").agg(F.count(F.lit(1)).alias("orders"))
    n_trades = trades.groupBy("trade_date").agg(F.count(F.lit(1)).alias("trades"))
    money = pnl.groupBy("trade_date").agg(
        exact_sum(F.col("realised_pnl")).alias("realised_pnl"),
        exact_sum(F.col("unreal_pnl")).alias("unreal_pnl"),
        exact_sum(F.col("cash")).alias("cash"),
    )
    zero = F.lit(0.0)
    return (
        n_orders.join(n_trades, "trade_date", "left")
        .join(money, "trade_date", "left")
        .select(
            "trade_date",
            "orders",
            F.coalesce(F.col("trades"), F.lit(0).cast("bigint")).alias("trades"),
            F.coalesce(F.col("realised_pnl"), zero).alias("realised_pnl"),
            F.coalesce(F.col("unreal_pnl"), zero).alias("unreal_pnl"),
            F.coalesce(F.col("cash"), zero).alias("cash"),
        )
    )


def _read(spark: SparkSession, root: str, table: str, dates: list[dt.date]) -> DataFrame:
    schema = schemas.DAY_TABLES[table]
    return (
        spark.read.schema(schema)
        .parquet(f"{root}/{table}")
        .filter(F.col("trade_date").isin(*dates))
        .select(*schema.fieldNames())
    )


def publish_settlement(
    spark: SparkSession,
    orders: DataFrame,
    quotes: DataFrame,
    root: str,
    dates: list[dt.date],
    overwrite: bool = False,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> None:
    """Settle and publish exactly ``dates`` (a date without orders gets empty tables)."""
    sinks.begin_publish(spark, root, dates, sinks.TABLE_ORDER, overwrite)
    if not dates:
        return
    # Range partitioning on the order key serves both the resend removal (copies of
    # a key are identical rows) and the date-partitioned write, so the orders cross
    # the network once.
    orders = (
        orders.filter(F.col("trade_date").isin(*dates))
        .repartitionByRange(*ORDER_KEY)
        .distinct()
    )
    sinks.write_table(spark, orders.select(*schemas.ORDERS.fieldNames()), root, "orders", dates)
    written_orders = _read(spark, root, "orders", dates)

    prices = sized_lookup(
        fills.opening_prices(quotes.filter(F.col("trade_date").isin(*dates))), max_broadcast_rows
    )
    trades = fills.fill_orders(written_orders, prices, seed=seed or 0, max_broadcast_rows=max_broadcast_rows)
    sinks.write_table(spark, trades, root, "trades", dates)
    written_trades = _read(spark, root, "trades", dates)

    positions = ledger.daily_positions(written_trades)
    sinks.write_table(spark, positions, root, "positions", dates, cluster_by=["desk_id", "symbol"])
    written_positions = _read(spark, root, "positions", dates)

    pnl = settled_pnl(written_trades, written_positions, prices, desk_spine(written_orders))
    sinks.write_table(spark, pnl.select(*schemas.PNL.fieldNames()), root, "pnl", dates, cluster_by=["desk_id"])
    sinks.finish_publish(spark, root, dates, seed, engine_version)
    # Everything is written; the cached price lookups are no longer needed.
    release_lookups()


def published_summary(spark: SparkSession, root: str, dates: list[dt.date]) -> DataFrame:
    if not dates:
        return spark.createDataFrame([], schemas.DAY_SUMMARY)
    return day_summary(
        _read(spark, root, "orders", dates), _read(spark, root, "trades", dates), _read(spark, root, "pnl", dates)
    )


def settle_days(
    spark: SparkSession,
    orders: DataFrame,
    quotes: DataFrame,
    root: str,
    overwrite: bool = False,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Settle every trade date of ``orders`` and publish it; returns the day summary."""
    dates = sinks.dates_of([orders])
    publish_settlement(spark, orders, quotes, root, dates, overwrite, seed, engine_version)
    return published_summary(spark, root, dates)


def settle_trade_date(
    spark: SparkSession,
    date_text: str,
    orders: DataFrame,
    quotes: DataFrame,
    root: str,
    overwrite: bool = False,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Settle one date given as text; an invalid date raises before anything is written."""
    day = parse_trade_date(date_text)
    day_orders = orders.filter(F.col("trade_date") == F.lit(day))
    day_quotes = quotes.filter(F.col("trade_date") == F.lit(day))
    publish_settlement(spark, day_orders, day_quotes, root, [day], overwrite, seed, engine_version)
    summary = published_summary(spark, root, [day])
    empty_day = spark.createDataFrame([(day, 0, 0, 0.0, 0.0, 0.0)], schemas.DAY_SUMMARY)
    # A date without orders still reports one all-zero row.
    return summary.unionByName(empty_day.join(summary.select("trade_date"), "trade_date", "left_anti"))


def resume_settle_days(
    spark: SparkSession,
    orders: DataFrame,
    quotes: DataFrame,
    root: str,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Redo only the dates without a manifest; complete dates are left untouched."""
    dates = sinks.dates_of([orders])
    complete = sinks.manifest_dates(spark, root)
    todo = [d for d in dates if d not in complete]
    publish_settlement(spark, orders, quotes, root, todo, True, seed, engine_version)
    summary = published_summary(spark, root, dates)
    return summary.withColumn("resumed", F.col("trade_date").isin(*todo) if todo else F.lit(False))


def settle_late_orders(
    spark: SparkSession,
    orders: DataFrame,
    quotes: DataFrame,
    root: str,
    seed: int | None = None,
    engine_version: str = ENGINE_VERSION,
) -> DataFrame:
    """Take in the orders that arrived since ``root`` was published.

    ``orders`` is everything received so far. A date with orders that ``root`` lacks is
    settled again from all of its orders, late ones included; other published dates keep
    their files. A resent copy of a published order is nothing new. Afterwards ``root``
    holds what one settlement of all orders would publish.

    Returns the day summary with ``new_orders`` and ``action`` for every date: NEW,
    RESETTLED or KEPT. A run that is broken off leaves changed dates without a manifest, so
    the next one settles them.
    """
    dates = sinks.dates_of([orders])
    complete = sinks.manifest_dates(spark, root)
    published = [d for d in dates if d in complete]
    keys = orders.select(*ORDER_KEY).distinct()
    if published:
        # Only the keys are compared; nothing else of the published orders is read.
        keys = keys.join(_read(spark, root, "orders", published).select(*ORDER_KEY), ORDER_KEY, "left_anti")
    new = {r["trade_date"]: r["count"] for r in keys.groupBy("trade_date").count().collect()}
    publish_settlement(spark, orders, quotes, root, [d for d in dates if new.get(d)], True, seed, engine_version)

    def action(d: dt.date) -> str:
        return "NEW" if d not in complete else "RESETTLED" if new.get(d) else "KEPT"

    actions = spark.createDataFrame([(d, new.get(d, 0), action(d)) for d in dates], "trade_date date, new_orders bigint, action string")
    return actions.join(published_summary(spark, root, dates), "trade_date")
