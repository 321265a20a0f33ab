"""Books that run on overnight: positions and cash carried from day to day.

Nothing restarts in the morning. A desk's shares, cost basis and cash follow from all its
trades by trade date, then seq, and every close values the whole book, symbols that did not
trade that day included.

The ledger's fold depends on order, so a position that trades for years can't be spread by
hashing. Each of its days (and each seq range of a large day) folds by itself, given the
shares that enter it; the results, a few numbers a day, are then composed in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postrade.functions.money import exact_sum, from_parts, money_parts
from postrade.functions.orders import cash_flow, no_negative_zero
from postrade.operators import ledger
from postrade.operators.joins import sized_lookup
from postrade.operators.market import usable
from postrade.sources.sinks import dates_of


def on_every_date(changes: DataFrame, key: list[str], calendar: list[dt.date]) -> DataFrame:
    """``changes`` (one row per key and trade_date) repeated on every date of ``calendar``
    from its own date until the key's next change."""
    dates = F.lit(calendar)

    def place(date: Column) -> Column:
        return F.size(F.filter(dates, lambda d: d < date)) + 1

    following = F.lead("trade_date").over(Window.partitionBy(*key).orderBy("trade_date"))
    spans = changes.withColumns({"_from": place(F.col("trade_date")), "_next": following}).withColumn(
        "_to", F.when(F.col("_next").isNull(), len(calendar) + 1).otherwise(place(F.col("_next")))
    )
    days = F.explode(F.slice(dates, F.col("_from"), F.col("_to") - F.col("_from")))
    return spans.where("_from < _to").withColumn("trade_date", days).drop("_from", "_next", "_to")


def carried_marks(marks: DataFrame, calendar: list[dt.date]) -> DataFrame:
    """Each symbol's mark on every date of ``calendar``: that date's, else the latest before.
    A NaN mid is no mark."""
    known = marks.where(usable(F.col("mid"))).groupBy("trade_date", "symbol").agg(F.max("mid").alias("mark"))
    return on_every_date(known, ["symbol"], calendar)


def carried_books(trades: DataFrame, marks: DataFrame, chunk_rows: int | None = ledger.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Every desk's book at each close from its first trading date on.

    ``cash`` so far, ``open_positions``, their ``market_value`` at the latest mark (or cost
    basis where there is none), ``net_pnl`` = cash + market value, and ``day_pnl``, its gain
    since the close before. ``day_pnl`` adds up to the last ``net_pnl``.
    """
    calendar = dates_of([trades])
    changes = ledger.carried_positions(trades, chunk_rows)
    held = on_every_date(changes.drop("cu", "cn", "co"), ledger.BOOK_KEY, calendar).where("shares <> 0")
    priced = held.join(sized_lookup(carried_marks(marks, calendar)), ["trade_date", "symbol"], "left")
    worth = priced.groupBy("trade_date", "desk_id").agg(
        F.count(F.lit(1)).alias("open_positions"),
        exact_sum(F.col("shares") * F.coalesce("mark", "cost_basis")).alias("market_value"),
    )
    so_far = Window.partitionBy("desk_id").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    flows = changes.groupBy("trade_date", "desk_id").agg(*(F.sum(c).alias(c) for c in ("cu", "cn", "co")))
    cash = flows.select("trade_date", "desk_id", from_parts(*(F.sum(c).over(so_far) for c in ("cu", "cn", "co"))).alias("cash"))
    books = on_every_date(cash, ["desk_id"], calendar).join(worth, ["trade_date", "desk_id"], "left")
    value = F.coalesce("market_value", F.lit(0.0))
    days = Window.partitionBy("desk_id").orderBy("trade_date")
    return books.withColumn("net_pnl", no_negative_zero(F.col("cash") + value)).select(
        "trade_date",
        "desk_id",
        "cash",
        F.coalesce("open_positions", F.lit(0)).cast("bigint").alias("open_positions"),
        value.alias("market_value"),
        "net_pnl",
        no_negative_zero(F.col("net_pnl") - F.coalesce(F.lag("net_pnl").over(days), F.lit(0.0))).alias("day_pnl"),
    )


def value_at_risk(trades: DataFrame, marks: DataFrame, chunk_rows: int | None = ledger.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """What each desk's book at each close would lose if earlier days' price moves came again.

    A row's scenarios are all trade dates up to its own but the very first. A symbol moves
    by its mark over its mark on the trade date before, or not at all where one is missing
    or the earlier one is 0. ``worst_loss`` is the largest loss over the book, ``worst_date``
    its first date, ``var_90`` the loss that a tenth of the scenarios reach.
    """
    calendar = dates_of([trades])
    changes = ledger.carried_positions(trades, chunk_rows)
    filled = carried_marks(marks, calendar)
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    before = F.lag("mark").over(by_date)
    move = F.when(before != 0, F.col("mark") / before - 1)
    moves = (
        filled.select("symbol", F.col("trade_date").alias("scenario"), move.alias("move"))
        .where("move <> 0")
        .groupBy("symbol")
        .agg(F.collect_list(F.struct("scenario", "move")).alias("moves"))
    )
    held = on_every_date(changes.drop("cu", "cn", "co"), ledger.BOOK_KEY, calendar).where("shares <> 0")
    exposed = held.join(sized_lookup(filled), ["trade_date", "symbol"]).select(
        "trade_date", "desk_id", "symbol", (F.col("shares") * F.col("mark")).alias("value")
    )
    earlier = F.explode(F.filter("moves", lambda m: m["scenario"] <= F.col("trade_date")))
    losses = (
        exposed.join(sized_lookup(moves), "symbol")
        .select("trade_date", "desk_id", "value", earlier.alias("m"))
        .groupBy("trade_date", "desk_id", F.col("m.scenario").alias("scenario"))
        .agg(exact_sum(-F.col("value") * F.col("m.move")).alias("loss"))
    )
    books = on_every_date(changes.select("trade_date", "desk_id").distinct(), ["desk_id"], calendar)
    dates = F.filter(F.lit(calendar[1:]).cast("array<date>"), lambda d: d <= F.col("trade_date"))
    every = books.select("trade_date", "desk_id", F.explode(dates).alias("scenario")).join(losses, ["trade_date", "desk_id", "scenario"], "left")
    ordered = F.sort_array(F.collect_list(F.struct((-F.coalesce("loss", F.lit(0.0))).alias("gain"), "scenario")))
    ranked = every.groupBy("trade_date", "desk_id").agg(ordered.alias("ranked"))
    tenth = F.ceil(F.size("ranked") / 10).cast("int")
    risks = ranked.select(
        "trade_date",
        "desk_id",
        F.size("ranked").cast("bigint").alias("scenarios"),
        no_negative_zero(-F.col("ranked")[0]["gain"]).alias("worst_loss"),
        F.col("ranked")[0]["scenario"].alias("worst_date"),
        no_negative_zero(-F.element_at("ranked", tenth)["gain"]).alias("var_90"),
    )
    return books.join(risks, ["trade_date", "desk_id"], "left").select(
        "trade_date", "desk_id", F.coalesce("scenarios", F.lit(0)).cast("bigint").alias("scenarios"), "worst_loss", "worst_date", "var_90"
    )


def _quotes_for_each_date(quotes: DataFrame, earliest: dict[dt.date, dt.date]) -> DataFrame:
    """(trade_date, symbol, ts, mid): for each date the quotes from its ``earliest`` day on,
    and every symbol's latest quote before that day."""
    spark = quotes.sparkSession
    known = quotes.where(usable(F.col("mid"))).groupBy("trade_date", "symbol", "ts").agg(F.max("mid").alias("mid"))
    quoted = dates_of([quotes])
    same, before = [], []
    for date, first in earliest.items():
        same += [(q, date) for q in quoted if first <= q <= date]
        before += [(max(q for q in quoted if q < first), date)] if any(q < first for q in quoted) else []

    def on_their_dates(frame: DataFrame, pairs: list[tuple[dt.date, dt.date]]) -> DataFrame:
        # A calendar's worth of pairs.
        for_date = F.broadcast(spark.createDataFrame(pairs, "trade_date date, for_date date"))
        return frame.join(for_date, "trade_date").select(F.col("for_date").alias("trade_date"), "symbol", "ts", "mid")

    last = known.groupBy("trade_date", "symbol").agg(F.max(F.struct("ts", "mid")).alias("last"))
    carried = on_every_date(last, ["symbol"], quoted).select("trade_date", "symbol", "last.*")
    return on_their_dates(known, same).unionByName(on_their_dates(carried, before))


def desk_drawdown_as_of(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """The worst intraday fall of each desk's net P&L, its whole book revalued at the latest
    quotes after every trade.

    A trade's moment is the latest execution time among it and the desk's earlier trades of
    the day, so late reports never turn time back. Trades and quotes of each position are
    put in one order of time, in which each changes the position's value by a little; the
    desk's net P&L is the running sum of these changes and its cash. So the work grows with
    trades and quotes, not with trades times symbols. ``trades`` must be one row per
    trade_date and seq. Without a quote a position counts at its cost basis.
    """
    desk = ["trade_date", "desk_id"]
    so_far = (Window.unboundedPreceding, 0)
    moment = F.max("ts_exec").over(Window.partitionBy(*desk).orderBy("seq").rowsBetween(*so_far))
    flows = trades.select("trade_date", "seq", cash_flow().alias("flow"), "ts_exec")
    states = ledger.position_history(trades).select(*ledger.POS_KEY, "seq", "shares", "cost_basis")
    booked = states.join(flows, ["trade_date", "seq"]).withColumn("at", moment).drop("ts_exec")

    day = F.to_date(F.least(F.min("ts_exec"), F.max("trade_date").cast("timestamp_ntz")))
    earliest = {r.trade_date: r.day for r in trades.groupBy("trade_date").agg(day.alias("day")).collect()}
    traded = booked.select(*ledger.POS_KEY).distinct()
    quoted = _quotes_for_each_date(quotes, earliest).join(traded, ["trade_date", "symbol"])
    events = booked.unionByName(quoted.select(*ledger.POS_KEY, F.col("ts").alias("at"), "mid"), allowMissingColumns=True)

    # Of equal times the quote comes first; trades follow in seq order.
    order = [F.asc_nulls_first("at"), F.asc_nulls_first("seq")]
    position = Window.partitionBy(*ledger.POS_KEY).orderBy(*order)

    def latest(column: str) -> Column:
        return F.last(column, ignorenulls=True).over(position.rowsBetween(*so_far))

    value = F.coalesce(latest("shares") * F.coalesce(latest("mid"), latest("cost_basis")), F.lit(0.0))
    valued = events.withColumn("value", value)
    change = F.col("value") - F.coalesce(F.lag("value").over(position), F.lit(0.0)) + F.coalesce("flow", F.lit(0.0))
    units, billionths, odd = money_parts(F.col("change"))
    changes = valued.withColumn("change", change).select(*desk, "at", "seq", units.alias("u"), billionths.alias("b"), odd.alias("o"))
    running = Window.partitionBy(*desk).orderBy(*order).rowsBetween(*so_far)
    net = changes.withColumn("net", from_parts(*(F.sum(c).over(running) for c in "ubo"))).where("seq IS NOT NULL")
    peak = F.greatest(F.lit(0.0), F.max("net").over(Window.partitionBy(*desk).orderBy("seq").rowsBetween(*so_far)))
    return net.withColumn("fall", peak - F.col("net")).groupBy(*desk).agg(
        F.min("net").alias("low_net_pnl"), F.max_by("net", "seq").alias("close_net_pnl"), F.max("fall").alias("max_drawdown")
    )
