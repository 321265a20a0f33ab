"""Activity, reconciliation and data-quality reports over orders and executions.

All of these aggregate map-side before their shuffle, so hot symbols, desks and
clients cost one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.functions import orders as fo
from postrade.functions.money import exact_sum
from postrade.operators.fills import normalize_orders
from postrade.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, sized_lookup
from postrade.operators.market import SESSION_MINUTES, SESSION_OPEN_MINUTE, latest_mids, minute_of_day

DESK_KEY = ["trade_date", "desk_id"]


def desk_activity(trades: DataFrame) -> DataFrame:
    """Trades, shares, notional, fees and buys per desk and day."""
    return (
        trades.withColumn("desk_id", fo.desk_or_default())
        .groupBy(*DESK_KEY)
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.sum("qty_exec").cast("bigint").alias("shares"),
            exact_sum(F.col("px_exec") * F.col("qty_exec")).alias("notional"),
            exact_sum(F.col("fee")).alias("fees"),
            F.count(F.when(fo.is_buy(), F.lit(1))).alias("buys"),
        )
    )


def symbol_turnover(trades: DataFrame) -> DataFrame:
    """Trades, shares, notional and volume-weighted price per symbol and day."""
    agg = trades.groupBy("trade_date", "symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty_exec").cast("bigint").alias("shares"),
        exact_sum(F.col("px_exec") * F.col("qty_exec")).alias("notional"),
    )
    return agg.withColumn(
        "vwap", F.when(F.col("shares") != 0, F.col("notional") / F.col("shares"))
    )


def client_commissions(trades: DataFrame, orders: DataFrame) -> DataFrame:
    """Trades, shares and fees per client and day, clients taken from the orders.

    An order id naming several clients takes the smallest one; trades without a
    matching order fall under a null client.
    """
    owners = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("client_id").alias("client_id")
    )
    tagged = trades.select("trade_date", "order_id", "qty_exec", "fee").join(owners, "order_id", "left")
    return tagged.groupBy("trade_date", "client_id").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("qty_exec").cast("bigint").alias("shares"),
        exact_sum(F.col("fee")).alias("fees"),
    )


def order_resends(raw_orders: DataFrame) -> DataFrame:
    """Rows, distinct orders, resent rows and ids replayed under a new seq, per day."""
    per_id = raw_orders.groupBy("trade_date", "order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("seq").alias("seqs")
    )
    return per_id.groupBy("trade_date").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.sum("seqs").cast("bigint").alias("orders"),
        (F.sum("rows") - F.sum("seqs")).cast("bigint").alias("resent_rows"),
        F.count(F.when(F.col("seqs") >= 2, F.lit(1))).alias("replayed_ids"),
    )


def order_time_check(orders: DataFrame) -> DataFrame:
    ts = F.col("ts_created")
    m = minute_of_day(ts)
    status = (
        F.when(ts.isNull(), F.lit("NULL_TIME"))
        .when(F.to_date(ts) != F.col("trade_date"), F.lit("OTHER_DATE"))
        .when(m < SESSION_OPEN_MINUTE, F.lit("PRE_OPEN"))
        .when(m >= SESSION_OPEN_MINUTE + SESSION_MINUTES, F.lit("AFTER_CLOSE"))
        .otherwise(F.lit("IN_SESSION"))
    )
    return orders.select("trade_date", "seq", "order_id", "ts_created", status.alias("time_status"))


def approx_distinct_clients(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clients per symbol and day."""
    return orders.groupBy("trade_date", "symbol").agg(
        F.approx_count_distinct("client_id", rsd).alias("approx_clients")
    )


def order_size_quantiles(orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate p50, p90, p99 of positive order sizes per desk."""
    sized = orders.filter(F.col("qty").isNotNull() & (F.col("qty") > 0)).withColumn(
        "desk_id", fo.desk_or_default()
    )
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return sized.groupBy("desk_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "desk_id",
        "n",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def order_status_counts(labelled: DataFrame) -> DataFrame:
    return (
        labelled.withColumn("desk_id", fo.desk_or_default())
        .groupBy("trade_date", "desk_id", "status")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def execution_slippage(
    trades: DataFrame, prices: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Each execution's price against its symbol's opening mid: px / mid − 1, null where
    the mid is zero."""
    lookup = sized_lookup(prices.select("trade_date", "symbol", "mid"), max_broadcast_rows)
    joined = trades.join(lookup, ["trade_date", "symbol"], "left")
    return joined.select(
        "trade_date",
        "seq",
        "symbol",
        "side",
        "px_exec",
        "mid",
        (F.try_divide("px_exec", "mid") - F.lit(1.0)).alias("rel_diff"),
    )


def implementation_shortfall(orders: DataFrame, executions: DataFrame, quotes: DataFrame, marks: DataFrame) -> DataFrame:
    """What every order cost against the price when it was sent.

    ``exec_cost`` is what its executions lost against that price, ``missed_cost`` what the
    part left unfilled would have earned until the close; gains are negative. An order id
    sent several times counts as first sent. Executions must be one row per trade_date and
    seq. Both costs are null without any quote, the second also without a closing mark.
    """
    rest = [c for c in orders.columns if c not in ("order_id", "trade_date", "seq")]
    sent = orders.groupBy("order_id").agg(F.min_by(F.struct("trade_date", "seq", *rest), F.struct("trade_date", "seq")).alias("row"))
    sent = normalize_orders(sent.select("order_id", "row.*")).select("order_id", "trade_date", "client_id", "symbol", "side", "qty", "ts_created")
    done = executions.where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.sum("qty_exec").cast("bigint").alias("filled"),
        exact_sum(F.col("fee")).alias("fees"),
        exact_sum(F.col("px_exec") * F.col("qty_exec")).alias("paid"),
    )
    close = sized_lookup(marks.select("trade_date", "symbol", F.col("mid").alias("close")))
    costed = latest_mids(sent, quotes, "ts_created", "arrival_mid").join(close, ["trade_date", "symbol"], "left").join(done, "order_id", "left")
    filled = F.coalesce("filled", F.lit(0).cast("bigint"))
    arrival = F.col("arrival_mid")
    sign = F.when(F.col("side") == "BUY", 1).otherwise(-1)
    lost = F.when(F.col("paid").isNull(), arrival * 0.0).otherwise(F.col("paid") - arrival * filled)
    return costed.select(
        "order_id",
        "trade_date",
        "client_id",
        "arrival_mid",
        filled.alias("filled"),
        F.coalesce("fees", F.lit(0.0)).alias("fees"),
        fo.no_negative_zero(sign * lost).alias("exec_cost"),
        fo.no_negative_zero(sign * F.greatest(F.col("qty") - filled, F.lit(0)) * (F.col("close") - arrival)).alias("missed_cost"),
    )


def reconcile_executions(engine: DataFrame, reported: DataFrame) -> DataFrame:
    """Engine fills against reported executions per order id, with break status."""

    def per_order(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.filter(F.col("order_id").isNotNull())
            .groupBy("order_id")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_fills"),
                F.sum("qty_exec").cast("bigint").alias(f"{prefix}_qty"),
            )
        )

    joined = per_order(engine, "engine").join(per_order(reported, "reported"), "order_id", "full")
    zero = F.lit(0).cast("bigint")
    ef = F.coalesce(F.col("engine_fills"), zero)
    rf = F.coalesce(F.col("reported_fills"), zero)
    eq = F.coalesce(F.col("engine_qty"), zero)
    rq = F.coalesce(F.col("reported_qty"), zero)
    status = (
        F.when(rf == 0, F.lit("ENGINE_ONLY"))
        .when(ef == 0, F.lit("REPORTED_ONLY"))
        .when(eq != rq, F.lit("QTY_BREAK"))
        .otherwise(F.lit("MATCHED"))
    )
    return joined.select(
        "order_id",
        ef.alias("engine_fills"),
        rf.alias("reported_fills"),
        eq.alias("engine_qty"),
        rq.alias("reported_qty"),
        status.alias("status"),
    )


def firm_positions(positions: DataFrame) -> DataFrame:
    """Net shares per symbol and day over desks, and how many desks held a position."""
    return positions.groupBy("trade_date", "symbol").agg(
        F.sum("shares").cast("bigint").alias("shares"), F.count(F.lit(1)).alias("desks")
    )


def position_extremes(history: DataFrame) -> DataFrame:
    """Largest long and short share positions reached per key, and zero crossings."""
    return history.groupBy("trade_date", "desk_id", "symbol").agg(
        F.max("shares").alias("max_shares"),
        F.min("shares").alias("min_shares"),
        ((F.min("shares") < 0) & (F.max("shares") > 0)).alias("crossed_zero"),
    )
