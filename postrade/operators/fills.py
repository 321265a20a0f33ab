"""Opening prices, the fill rules and the shaping of fills into trades.

An order fills all-or-nothing against its symbol's opening mid for its trade date:

* no opening price: ``NO_PRICE``;
* a market order, or a limit order without a limit: ``FILLED_MARKET`` at
  ``mid × (1 + slippage)``, whatever the side (slippage is not signed by side);
* any other type than ``LMT``: ``BAD_TYPE``;
* a side other than ``BUY``/``SELL``: ``BAD_SIDE``;
* a buy limit at or above the mid, or a sell limit at or below it: ``FILLED_LIMIT``
  at the mid; a NaN limit or mid never passes a comparison;
* otherwise ``NOT_MARKETABLE``.

No order affects another, so the whole step is one join, one projection and one
filter under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postrade.functions import orders as fo
from postrade.functions.ids import uuid_from_key
from postrade.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, sized_lookup

PRICE_KEY = ["trade_date", "symbol"]
FILLED = ("FILLED_MARKET", "FILLED_LIMIT")

ORDER_COLUMNS = [
    "trade_date",
    "seq",
    "order_id",
    "client_id",
    "desk_id",
    "symbol",
    "side",
    "order_type",
    "qty",
    "limit_px",
    "slippage",
    "ts_created",
]

TRADE_COLUMNS = [
    "trade_date",
    "seq",
    "trade_id",
    "order_id",
    "desk_id",
    "symbol",
    "side",
    "qty_exec",
    "px_exec",
    "fee",
    "ts_exec",
]


def opening_prices(quotes: DataFrame) -> DataFrame:
    """First quoted mid per trade_date and symbol, with the time it was quoted.

    Null mids are skipped; NaN is a value. Pre-open prints count. When prints at the
    opening time disagree, the smallest mid is taken (NaN ranks above numbers), so
    reruns always pick the same one. Aggregates map-side, so a hot symbol costs one
    partial row per task before the shuffle.
    """
    return (
        quotes.filter(F.col("mid").isNotNull())
        .groupBy(*PRICE_KEY)
        .agg(F.min_by("mid", F.struct("ts", "mid")).alias("mid"), F.min("ts").alias("opened_at"))
    )


def normalize_orders(orders: DataFrame) -> DataFrame:
    """Read type, side and quantity the way the fill step does; nothing is trimmed."""
    return orders.withColumns(
        {
            "order_type": fo.norm_order_type(),
            "side": fo.norm_side(),
            "qty": fo.norm_qty(),
        }
    ).select(*ORDER_COLUMNS)


def attach_prices(
    orders: DataFrame, prices: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Orders with their opening mid; orders without a price drop out."""
    lookup = sized_lookup(prices.select(*PRICE_KEY, "mid"), max_broadcast_rows)
    return orders.join(lookup, PRICE_KEY, "inner").select(*ORDER_COLUMNS, "mid")


def _marketable(side: Column, limit: Column, mid: Column) -> Column:
    comparable = ~F.isnan(limit) & ~F.isnan(mid)
    return comparable & (
        ((side == F.lit("BUY")) & (limit >= mid)) | ((side == F.lit("SELL")) & (limit <= mid))
    )


def status_column(order_type: Column, side: Column, limit: Column, mid: Column) -> Column:
    is_market = (order_type == F.lit("MKT")) | ((order_type == F.lit("LMT")) & limit.isNull())
    return (
        F.when(mid.isNull(), F.lit("NO_PRICE"))
        .when(is_market, F.lit("FILLED_MARKET"))
        .when(order_type != F.lit("LMT"), F.lit("BAD_TYPE"))
        .when(~side.isin("BUY", "SELL"), F.lit("BAD_SIDE"))
        .when(_marketable(side, limit, mid), F.lit("FILLED_LIMIT"))
        .otherwise(F.lit("NOT_MARKETABLE"))
    )


def market_price(mid: Column, slippage: Column) -> Column:
    return mid * (F.lit(1.0) + F.coalesce(slippage, F.lit(0.0)))


def label_orders(
    orders: DataFrame,
    prices: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    slippage: Column | None = None,
) -> DataFrame:
    """Normalised orders with ``mid``, ``status`` and the fill price ``px_fill``.

    ``orders`` must hold one row per (trade_date, seq). ``slippage`` is any expression or
    user function of the normalised order and its ``mid``; by default the order's own.
    """
    slippage = F.col("slippage") if slippage is None else slippage
    lookup = sized_lookup(prices.select(*PRICE_KEY, "mid"), max_broadcast_rows)
    labelled = normalize_orders(orders).join(lookup, PRICE_KEY, "left")
    status = status_column(F.col("order_type"), F.col("side"), F.col("limit_px"), F.col("mid"))
    return labelled.withColumn("status", status).withColumn(
        "px_fill",
        F.when(F.col("status") == "FILLED_MARKET", market_price(F.col("mid"), slippage))
        .when(F.col("status") == "FILLED_LIMIT", F.col("mid")),
    )


def order_status(labelled: DataFrame) -> DataFrame:
    return labelled.select("trade_date", "seq", "order_id", "status", "mid")


def fill_market(labelled: DataFrame) -> DataFrame:
    """Priced market orders at mid × (1 + slippage), every side filling."""
    return labelled.filter(F.col("mid").isNotNull() & (F.col("order_type") == "MKT")).select(
        "trade_date",
        "seq",
        "side",
        "mid",
        market_price(F.col("mid"), F.col("slippage")).alias("px_exec"),
    )


def fill_limit(labelled: DataFrame) -> DataFrame:
    """Marketable priced limit orders, filled at the mid."""
    return labelled.filter(
        (F.col("order_type") == "LMT")
        & F.col("limit_px").isNotNull()
        & F.col("mid").isNotNull()
        & _marketable(F.col("side"), F.col("limit_px"), F.col("mid"))
    ).select("trade_date", "seq", "side", "limit_px", "mid", F.col("mid").alias("px_exec"))


def fill_unpriced_limit(labelled: DataFrame) -> DataFrame:
    """Priced limit orders without a limit, filled as market orders."""
    return labelled.filter(
        F.col("mid").isNotNull() & (F.col("order_type") == "LMT") & F.col("limit_px").isNull()
    ).select(
        "trade_date",
        "seq",
        "side",
        "mid",
        market_price(F.col("mid"), F.col("slippage")).alias("px_exec"),
    )


def to_trades(
    labelled: DataFrame,
    rate: float = fo.COMMISSION_RATE,
    minimum: float = fo.COMMISSION_MINIMUM,
    fee: Column | None = None,
) -> DataFrame:
    """Filled orders shaped as trade records, without an id.

    ``fee`` is any expression or user function of the order's columns, ``qty_exec`` and
    ``px_exec``; by default the rate a share with its minimum.
    """
    filled = labelled.filter(F.col("status").isin(*FILLED)).withColumns({"qty_exec": F.col("qty"), "px_exec": F.col("px_fill")})
    return filled.select(
        "trade_date",
        "seq",
        "order_id",
        "desk_id",
        "symbol",
        "side",
        "qty_exec",
        "px_exec",
        (fo.commission("qty_exec", rate, minimum) if fee is None else fee).alias("fee"),
        F.col("ts_created").alias("ts_exec"),
    )


def with_trade_ids(trades: DataFrame, seed: int = 0) -> DataFrame:
    return trades.withColumn(
        "trade_id", uuid_from_key(seed, "trade", "trade_date", "seq")
    ).select(*TRADE_COLUMNS)


def fill_orders(
    orders: DataFrame,
    prices: DataFrame,
    seed: int = 0,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    slippage: Column | None = None,
    fee: Column | None = None,
) -> DataFrame:
    """Orders (one row per trade_date and seq) → trades against the given prices, with the
    caller's own rules for slippage (``label_orders``) and fees (``to_trades``) if given."""
    labelled = label_orders(orders, prices, max_broadcast_rows, slippage)
    return with_trade_ids(to_trades(labelled, fee=fee), seed)


def commission_of(trades: DataFrame, rate: float = fo.COMMISSION_RATE, minimum: float = fo.COMMISSION_MINIMUM) -> DataFrame:
    return trades.select(
        "trade_date", "seq", "qty_exec", fo.commission(F.col("qty_exec"), rate, minimum).alias("fee")
    )


def replay_orders(orders: DataFrame, bars: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS // 50) -> DataFrame:
    """Orders replayed against the day's minute bars (``price_bars``) instead of one price.

    An order sees the bar of the minute it was created in and all later ones. Market orders
    fill at the first bar they see, with their slippage; limit orders at the first one whose
    mid reaches the limit. Returns each order's ``status`` (NO_PRICE, BAD_TYPE, BAD_SIDE,
    FILLED or EXPIRED) and, where it filled, its price, fee and time.

    A symbol-day's bars travel as one row, in quarters of an hour with their lowest and
    highest mid. An order passes over the quarters that can't fill it and looks at the bars
    of the first two that may: only the one it was created in can turn out too early.
    """
    quarter = F.window("ts", "15 minutes")["start"]
    quarters = bars.groupBy(*PRICE_KEY, quarter.alias("start")).agg(
        F.max("ts").alias("last"), F.min("mid").alias("low"), F.max("mid").alias("high"), F.sort_array(F.collect_list(F.struct("ts", "mid"))).alias("bars")
    )
    paths = quarters.groupBy(*PRICE_KEY).agg(F.sort_array(F.collect_list(F.struct("start", "last", "low", "high", "bars"))).alias("path"))
    limit = F.col("limit_px")
    at_market = (F.col("order_type") == "MKT") | ((F.col("order_type") == "LMT") & limit.isNull())
    # Without a time an order sees every bar.
    minute = F.coalesce(F.date_trunc("minute", "ts_created").cast("timestamp_ntz"), F.lit("0001-01-01").cast("timestamp_ntz"))
    # What the mids are compared with is worked out once for an order, not for every bar.
    asked = normalize_orders(orders).withColumns(
        {
            "at_market": at_market,
            "minute": minute,
            "buy_at": F.when(~at_market & (F.col("side") == "BUY") & ~F.isnan(limit), limit),
            "sell_at": F.when(~at_market & ~F.col("side").eqNullSafe("BUY") & ~F.isnan(limit), limit),
        }
    )
    priced = asked.join(sized_lookup(paths, max_broadcast_rows), PRICE_KEY, "left")

    def reached(last: Column, low: Column, high: Column) -> Column:
        return (last >= F.col("minute")) & (F.col("at_market") | (low <= F.col("buy_at")) | (high >= F.col("sell_at")))

    may_fill = F.slice(F.filter("path", lambda q: reached(q["last"], q["low"], q["high"])), 1, 2)
    fills = F.filter(F.flatten(F.transform(may_fill, lambda q: q["bars"])), lambda b: reached(b["ts"], b["mid"], b["mid"]))
    bar = priced.select(*ORDER_COLUMNS, "at_market", F.col("path").isNotNull().alias("has_bars"), F.get(fills, F.lit(0)).alias("bar"))
    status = (
        F.when(~F.col("has_bars"), "NO_PRICE")
        .when(~F.col("at_market") & (F.col("order_type") != "LMT"), "BAD_TYPE")
        .when(~F.col("at_market") & ~F.col("side").isin("BUY", "SELL"), "BAD_SIDE")
        .when(F.col("bar").isNull(), "EXPIRED")
        .otherwise("FILLED")
    )
    filled = F.col("status") == "FILLED"
    price = F.when(F.col("at_market"), market_price(F.col("bar.mid"), F.col("slippage"))).otherwise(F.col("bar.mid"))
    return bar.withColumn("status", status).select(
        "trade_date",
        "seq",
        "order_id",
        "status",
        F.when(filled, price).alias("px_exec"),
        F.when(filled, fo.commission("qty")).alias("fee"),
        F.when(filled, F.greatest(F.col("bar.ts"), F.col("ts_created"))).alias("ts_exec"),
    )
