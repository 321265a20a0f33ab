"""Marking positions and the daily desk P&L snapshot.

A position's mark is the mid of the given marks table for its trade_date and symbol,
else its own cost basis. Per desk and day:

* ``cash``: the exact sum of the desk's trade cash flows;
* ``unreal_pnl`` = Σ (mark − cost_basis) × shares;
* ``realised_pnl`` = Σ realised P&L of the positions;
* ``total_pnl`` = unreal + realised + cash, kept as the established report figure; it is
  not a profit: buying 50 at 20 with a fee of 1 and marking at 21 gives −951;
* ``gross_exposure`` = Σ |mark × shares|;
* ``num_positions``: positions traded that day, flat ones included;
* ``net_pnl`` = cash + Σ mark × shares, the true mark-to-market profit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postrade.functions import orders as fo
from postrade.functions.money import exact_sum, sum_of_parts
from postrade.operators import fills, ledger
from postrade.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, sized_lookup

MARK_KEY = ["trade_date", "symbol"]
DESK_KEY = ["trade_date", "desk_id"]
PNL_COLUMNS = [
    "trade_date",
    "desk_id",
    "cash",
    "unreal_pnl",
    "realised_pnl",
    "total_pnl",
    "gross_exposure",
    "num_positions",
    "net_pnl",
]


def mark_positions(
    positions: DataFrame, marks: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS
) -> DataFrame:
    """Positions with ``mark`` (the mark's mid, else cost basis) and ``has_mark``.

    ``marks`` must hold one row per trade_date and symbol.
    """
    lookup = sized_lookup(
        marks.select(*MARK_KEY, F.col("mid").alias("mark_mid"), F.lit(True).alias("has_mark")),
        max_broadcast_rows,
    )
    return positions.join(lookup, MARK_KEY, "left").select(
        *positions.columns,
        F.coalesce(F.col("mark_mid"), F.col("cost_basis")).alias("mark"),
        F.coalesce(F.col("has_mark"), F.lit(False)).alias("has_mark"),
    )


def _position_terms(marked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    shares = F.col("shares")
    mark = F.col("mark")
    return marked.select(
        *DESK_KEY,
        ((mark - F.col("cost_basis")) * shares).alias("unreal"),
        F.abs(mark * shares).alias("exposure"),
        (mark * shares).alias("market_value"),
        F.col("realised_pnl"),
        *keep,
    )


def _valuation_aggs() -> list:
    return [
        exact_sum(F.col("unreal")).alias("unreal_pnl"),
        exact_sum(F.col("realised_pnl")).alias("realised_pnl"),
        exact_sum(F.col("exposure")).alias("gross_exposure"),
        exact_sum(F.col("market_value")).alias("market_value"),
        F.count(F.lit(1)).alias("num_positions"),
    ]


def desk_valuation(marked: DataFrame) -> DataFrame:
    """Per desk and day: unrealised, realised, exposure, market value and count."""
    return _position_terms(marked).groupBy(*DESK_KEY).agg(*_valuation_aggs())


def pnl_from_parts(valuation: DataFrame, cash: DataFrame) -> DataFrame:
    """Join desk valuation with desk cash into the snapshot columns."""
    return _snapshot_columns(valuation.join(cash, DESK_KEY, "full"))


def _snapshot_columns(joined: DataFrame) -> DataFrame:
    zero = F.lit(0.0)
    cash_c = F.coalesce(F.col("cash"), zero)
    unreal = F.coalesce(F.col("unreal_pnl"), zero)
    realised = F.coalesce(F.col("realised_pnl"), zero)
    return joined.select(
        *DESK_KEY,
        cash_c.alias("cash"),
        unreal.alias("unreal_pnl"),
        realised.alias("realised_pnl"),
        fo.no_negative_zero(unreal + realised + cash_c).alias("total_pnl"),
        F.coalesce(F.col("gross_exposure"), zero).alias("gross_exposure"),
        F.coalesce(F.col("num_positions"), F.lit(0).cast("bigint")).alias("num_positions"),
        fo.no_negative_zero(cash_c + F.coalesce(F.col("market_value"), zero)).alias("net_pnl"),
    )


def pnl_snapshot(
    trades: DataFrame,
    positions: DataFrame,
    marks: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """One row per trade_date and desk with a trade.

    ``trades`` must hold one row per trade_date and seq; ``positions`` are the
    ledger's positions over those trades; ``marks`` one row per trade_date and symbol.
    """
    marked = mark_positions(positions, marks, max_broadcast_rows)
    return pnl_from_parts(desk_valuation(marked), ledger.desk_cash(trades)).select(*PNL_COLUMNS)


def desk_pnl(
    trades: DataFrame,
    marks: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """``pnl_snapshot`` of ``trades`` in one pass: the ledger fold carries each
    position's cash, so the trades cross the network once (grouped by position) and
    the desk totals come from the marked positions alone.

    ``trades`` may hold resent copies (rows sharing trade_date and seq); each seq is
    booked once. Values equal ``pnl_snapshot`` over the de-duplicated trades.
    """
    marked = mark_positions(ledger.positions_with_cash(trades), marks, max_broadcast_rows)
    cash_parts = ("cash_units", "cash_billionths", "cash_odd")
    per_desk = (
        _position_terms(marked, cash_parts)
        .groupBy(*DESK_KEY)
        .agg(*_valuation_aggs(), sum_of_parts(*cash_parts).alias("cash"))
    )
    return _snapshot_columns(per_desk).select(*PNL_COLUMNS)


def desk_drawdown(
    trades: DataFrame, marks: DataFrame, chunk_rows: int = ledger.DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Intraday path of each desk's net P&L, marked at the given marks.

    After each of a desk's trades in seq order, net P&L is its cash so far plus, over
    its positions, shares so far × the day's mark (or × the position's cost basis at
    that moment when the symbol has no mark): ``net_pnl`` of the snapshot, taken after
    every trade. Per trade_date and desk: ``trades``, ``low_net_pnl`` (the lowest
    value), ``close_net_pnl`` (after the last trade) and ``max_drawdown`` (the largest
    fall from the highest value reached before, the day starting flat at 0).

    Each trade's change in marked value comes from the sorted ledger replay; the
    running total and the running peak are cut into seq ranges with offsets from
    earlier ranges, so a desk holding most of a day's trades spreads over many tasks.
    """
    steps = ledger.position_history(trades, chunk_rows=chunk_rows, marks=marks).select(
        "trade_date", "seq", "desk_id", (F.col("flow") + F.col("mv_change")).alias("v")
    )
    net = ledger.running_total(steps, "v", chunk_rows)
    highs = net.groupBy(*DESK_KEY, "_chunk").agg(F.max("total").alias("high"))
    earlier = Window.partitionBy(*DESK_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = highs.select(*DESK_KEY, "_chunk", F.max("high").over(earlier).alias("prior_high"))
    within = Window.partitionBy(*DESK_KEY, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.lit(0.0), F.col("prior_high"), F.max("total").over(within))
    path = net.join(prior, DESK_KEY + ["_chunk"], "inner").select(
        *DESK_KEY, "seq", "total", (peak - F.col("total")).alias("fall")
    )
    return path.groupBy(*DESK_KEY).agg(
        F.count(F.lit(1)).alias("trades"),
        F.min("total").alias("low_net_pnl"),
        F.max_by("total", "seq").alias("close_net_pnl"),
        F.max("fall").alias("max_drawdown"),
    )


def unrealised_pnl(marked: DataFrame) -> DataFrame:
    return desk_valuation(marked).select(*DESK_KEY, "unreal_pnl")


def gross_exposure(marked: DataFrame) -> DataFrame:
    return desk_valuation(marked).select(*DESK_KEY, "gross_exposure")


def position_count(trades: DataFrame) -> DataFrame:
    """Distinct symbols traded per desk and day, flat positions included."""
    return (
        trades.select(*DESK_KEY[:1], fo.desk_or_default().alias("desk_id"), "symbol")
        .groupBy(*DESK_KEY)
        .agg(F.count_distinct("symbol").alias("num_positions"))
    )


# How an order is priced and charged in a what-if run; None keeps the usual rule.
CostRule = tuple[Column | None, Column | None]


def cost_scenarios(orders: DataFrame, prices: DataFrame, marks: DataFrame, scenarios: dict[str, CostRule]) -> DataFrame:
    """Trades, fees and net P&L of every desk and day if the same orders were settled under
    each scenario's rules for slippage and fees (see ``fills.fill_orders``). The rules
    change no decision on which orders fill."""

    def settled(name: str, slippage: Column | None, fee: Column | None) -> DataFrame:
        trades = fills.to_trades(fills.label_orders(orders, prices, slippage=slippage), fee=fee)
        charged = trades.groupBy("trade_date", fo.desk_or_default().alias("desk_id")).agg(
            F.count(F.lit(1)).alias("trades"), exact_sum(F.col("fee")).alias("fees")
        )
        net = desk_pnl(trades, marks).select(*DESK_KEY, "net_pnl")
        return charged.join(net, DESK_KEY).select(F.lit(name).alias("scenario"), *DESK_KEY, "trades", "fees", "net_pnl")

    return reduce(DataFrame.unionAll, [settled(name, *rules) for name, rules in scenarios.items()])
