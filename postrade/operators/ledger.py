"""The position ledger: shares, moving-average cost and realised P&L per position.

Position key: ``(trade_date, desk_id, symbol)``, a null desk booked to
``US_AGENCY``. Within a key trades apply in ascending ``seq`` from zero state, with
``q = qty_exec`` and ``p = px_exec``:

=========== ============ ========================================= ====================
side         shares s'    basis b'                                  realised r'
=========== ============ ========================================= ====================
exactly BUY  s + q        b if s' = 0, else (b·s + p·q) / s'        r
otherwise    s − q        0 if s' = 0, else b                       r + (p − b)·q
=========== ============ ========================================= ====================

The fold depends on order, so it is not a plain aggregate. Sells reduce the weight
of earlier buys, shorts leave negative or inflated bases, and buying back to flat
keeps a stale basis: all as the rule says.

**Hot keys.** One symbol can hold a large share of all trades, and an order-dependent
fold cannot be spread by a plain shuffle. Keys with more than ``chunk_rows`` trades are
cut into ``seq`` ranges of about ``chunk_rows`` trades. Once the shares entering a
chunk are known (a prefix sum of chunk totals), the basis after the chunk is an affine
function of the basis entering it, ``b_out = b0 + a·b_in``, and realised P&L is
``r_out = r_in + r0 + c·b_in``. Each chunk folds independently to ``(b0, r0, a, c)``
and the chunk results are composed in order. Keys at or under ``chunk_rows`` trades
fold in one piece, exactly as the sequential rule gives.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postrade.functions import orders as fo
from postrade.functions.money import exact_sum, from_parts, money_parts
from postrade.operators.joins import sized_lookup

POS_KEY = ["trade_date", "desk_id", "symbol"]
# Trade columns the fold reads, and with the fee, what cash needs.
LEDGER_COLUMNS = ["trade_date", "seq", "desk_id", "symbol", "side", "qty_exec", "px_exec"]
CASH_COLUMNS = LEDGER_COLUMNS + ["fee"]
DESK_KEY = ["trade_date", "desk_id"]
# A position that runs on overnight.
BOOK_KEY = ["desk_id", "symbol"]

# Trades per fold group. One group's trades are held in memory by one task.
DEFAULT_CHUNK_ROWS = 200_000


def booked(trades: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Trades reduced to what the ledger reads, with the desk defaulted.

    When the trades carry a fee, each trade's cash flow comes along split into exact
    parts (whole units, billionths, non-finite value), so that the fold can sum cash
    per position exactly while applying each seq once.
    """
    cash = []
    if "fee" in trades.columns:
        units, billionths, odd = money_parts(fo.cash_flow())
        cash = [units.alias("cu"), billionths.alias("cn"), odd.alias("co")]
    return trades.select(
        "trade_date",
        "seq",
        fo.desk_or_default().alias("desk_id"),
        "symbol",
        fo.is_buy("side").alias("is_buy"),
        F.col("qty_exec").alias("q"),
        F.col("px_exec").alias("p"),
        *cash,
        *keep,
    )


def _carries_cash(book: DataFrame) -> bool:
    return "cu" in book.columns


def _zero_units() -> Column:
    return F.lit(0).cast("decimal(38,0)")


def _chunk_plan(book: DataFrame, chunk_rows: int) -> DataFrame:
    """Where the fold cuts its large position keys: (key, slot, chunk).

    A slot is a range of ``chunk_rows`` seqs, which holds as many trades at most, since
    copies share their seq. Neighbouring slots make up a chunk until it has about
    ``chunk_rows`` trades and twice that at most, wherever the seqs lie. Only keys with
    more than ``chunk_rows`` trades are listed, and copies don't count.
    """
    slot = F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint")
    slots = book.groupBy(*POS_KEY, slot.alias("slot")).agg(F.count_distinct("seq").alias("n"))
    key = Window.partitionBy(*POS_KEY)
    before = F.sum("n").over(key.orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    return (
        slots.withColumns({"trades": F.sum("n").over(key), "before": before})
        .where(F.col("trades") > chunk_rows)
        .select(*POS_KEY, "slot", F.floor(F.col("before") / F.lit(chunk_rows)).cast("bigint").alias("chunk"))
    )


def key_load(trades: DataFrame, chunk_rows: int | None = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """How the ledger's work spreads over position keys, to size ``chunk_rows``.

    One row per (trade_date, desk_id, symbol): ``trades`` (distinct seq), ``rows``
    (as booked, resent copies included), ``share_of_day`` (its trades over all trades
    of the date), ``split`` (whether the fold cuts the key into seq ranges) and
    ``chunks`` (into how many).
    """
    book = booked(trades.select(*LEDGER_COLUMNS))
    stats = book.groupBy(*POS_KEY).agg(F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("trades"))
    days = stats.groupBy("trade_date").agg(F.sum("trades").alias("day_trades"))
    if chunk_rows:
        cut = _chunk_plan(book, chunk_rows).groupBy(*POS_KEY).agg(F.count_distinct("chunk").alias("cut"))
        stats = stats.join(cut, POS_KEY, "left")
    else:
        stats = stats.withColumn("cut", F.lit(None).cast("bigint"))
    return stats.join(days, "trade_date").select(
        *POS_KEY,
        "trades",
        F.col("n").alias("rows"),
        (F.col("trades") / F.col("day_trades")).alias("share_of_day"),
        F.col("cut").isNotNull().alias("split"),
        F.coalesce("cut", F.lit(1).cast("bigint")).alias("chunks"),
    )


def _assign_chunks(book: DataFrame, chunk_rows: int | None) -> tuple[DataFrame, bool]:
    """Adds ``chunk``: 0 for ordinary keys, a seq-range index for large ones. Returns the
    chunked trades and whether any key was split.

    A count of rows per key comes first; it is a single pass without the trades' values
    and settles the usual case, in which no key is large.
    """
    whole = book.withColumn("chunk", F.lit(0).cast("bigint"))
    if not chunk_rows:
        return whole, False
    large = book.groupBy(*POS_KEY).count().where(F.col("count") > chunk_rows).select(*POS_KEY)
    if large.isEmpty():
        return whole, False
    plan = _chunk_plan(book.join(large, POS_KEY, "left_semi"), chunk_rows)
    slot = F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint")
    placed = book.withColumn("slot", slot).join(plan, [*POS_KEY, "slot"], "left")
    chunk = F.coalesce("chunk", F.lit(0).cast("bigint"))
    return placed.select(*book.columns, chunk.alias("chunk")), True


def _chunk_entry_shares(chunked: DataFrame, split: bool) -> DataFrame | None:
    """Shares entering each chunk of a split key (prefix sum of earlier chunks)."""
    if not split:
        return None
    split_keys = chunked.filter(F.col("chunk") > 0).select(*POS_KEY).distinct()
    rows = chunked.join(split_keys, POS_KEY, "left_semi")
    totals = (
        rows.dropDuplicates(["trade_date", "seq"])
        .groupBy(*POS_KEY, "chunk")
        .agg(F.sum(F.when(F.col("is_buy"), F.col("q")).otherwise(-F.col("q"))).alias("dq"))
    )
    before = Window.partitionBy(*POS_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        *POS_KEY, "chunk", F.coalesce(F.sum("dq").over(before), F.lit(0)).cast("bigint").alias("s_in")
    )


def _cash_step(acc: Column, x: Column) -> list[Column]:
    """Cash parts after adding one trade's flow (see ``booked``)."""
    return [
        (acc["cu"] + F.coalesce(x["cu"], _zero_units())).cast("decimal(38,0)").alias("cu"),
        (acc["cn"] + F.coalesce(x["cn"], _zero_units())).cast("decimal(38,0)").alias("cn"),
        F.when(x["co"].isNull(), acc["co"]).otherwise(F.coalesce(acc["co"], F.lit(0.0)) + x["co"]).alias("co"),
    ]


def _fold_step(acc: Column, x: Column, with_cash: bool = False) -> Column:
    s, b, r, a, c = acc["s"], acc["b"], acc["r"], acc["a"], acc["c"]
    q, p = x["q"], x["p"]
    s_buy = s + q
    s_sell = s - q
    cash = _cash_step(acc, x) if with_cash else []
    buy = F.struct(
        s_buy.alias("s"),
        F.when(s_buy == 0, b).otherwise((b * s + p * q) / s_buy).alias("b"),
        r.alias("r"),
        F.when(s_buy == 0, a).otherwise(a * s / s_buy).alias("a"),
        c.alias("c"),
        x["seq"].alias("last"),
        (acc["n"] + 1).alias("n"),
        *cash,
    )
    sell = F.struct(
        s_sell.alias("s"),
        F.when(s_sell == 0, F.lit(0.0)).otherwise(b).alias("b"),
        (r + (p - b) * q).alias("r"),
        F.when(s_sell == 0, F.lit(0.0)).otherwise(a).alias("a"),
        (c - a * q).alias("c"),
        x["seq"].alias("last"),
        (acc["n"] + 1).alias("n"),
        *cash,
    )
    step = F.when(x["is_buy"], buy).otherwise(sell)
    # Repeated rows share seq and sort next to each other: apply each seq once.
    return F.when(F.coalesce(x["seq"] == acc["last"], F.lit(False)), acc).otherwise(step)


def _fold_chunks(chunked: DataFrame, entry: DataFrame | None) -> DataFrame:
    """One row per (key, chunk): shares out, basis/realised from zero entry, a, c."""
    if entry is not None:
        chunked = chunked.join(entry, POS_KEY + ["chunk"], "left")
        s_in = F.coalesce(F.first("s_in"), F.lit(0).cast("bigint"))
    else:
        s_in = F.lit(0).cast("bigint")
    with_cash = _carries_cash(chunked)
    fields = ["seq", "is_buy", "q", "p"] + (["cu", "cn", "co"] if with_cash else [])
    trades = F.array_sort(F.collect_list(F.struct(*fields)))
    cash = (
        [_zero_units().alias("cu"), _zero_units().alias("cn"), F.lit(None).cast("double").alias("co")]
        if with_cash
        else []
    )
    zero = F.struct(
        s_in.alias("s"),
        F.lit(0.0).alias("b"),
        F.lit(0.0).alias("r"),
        F.lit(1.0).alias("a"),
        F.lit(0.0).alias("c"),
        F.lit(None).cast("bigint").alias("last"),
        F.lit(0).cast("bigint").alias("n"),
        *cash,
    )
    def step(acc: Column, x: Column) -> Column:
        return _fold_step(acc, x, with_cash)

    return chunked.groupBy(*POS_KEY, "chunk").agg(F.aggregate(trades, zero, step).alias("st"))


def _compose(acc: Column, x: Column, with_cash: bool = False) -> Column:
    b_in, r_in = acc["b"], acc["r"]
    exact = b_in == F.lit(0.0)
    return F.struct(
        x["s"].alias("s"),
        F.when(exact, x["b"]).otherwise(x["b"] + x["a"] * b_in).alias("b"),
        F.when(exact, r_in + x["r"]).otherwise(r_in + x["r"] + x["c"] * b_in).alias("r"),
        (acc["n"] + x["n"]).alias("n"),
        F.greatest(acc["last"], x["last"]).alias("last"),
        *(_cash_step(acc, x) if with_cash else []),
    )


def _outputs(state: str, with_cash: bool) -> list[Column]:
    cols = [
        F.col(f"{state}.s").alias("shares"),
        fo.no_negative_zero(F.col(f"{state}.b")).alias("cost_basis"),
        fo.no_negative_zero(F.col(f"{state}.r")).alias("realised_pnl"),
        F.col(f"{state}.n").alias("trades"),
        F.col(f"{state}.last").alias("last_seq"),
    ]
    if with_cash:
        cols += [
            F.col(f"{state}.cu").alias("cash_units"),
            F.col(f"{state}.cn").alias("cash_billionths"),
            F.col(f"{state}.co").alias("cash_odd"),
        ]
    return cols


def fold_positions(
    trades: DataFrame,
    chunk_rows: int | None = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Final ledger state per position key, with trade count and last seq applied.

    ``trades`` needs trade_date, seq, desk_id, symbol, side, qty_exec, px_exec; rows
    sharing trade_date and seq are copies and are applied once, so the input need not
    be de-duplicated first. With a ``fee`` column the result also carries the
    position's cash in exact parts (``cash_units``, ``cash_billionths``,
    ``cash_odd``), summed over its distinct trades.
    """
    book = booked(trades)
    with_cash = _carries_cash(book)
    chunked, split = _assign_chunks(book, chunk_rows)
    entry = _chunk_entry_shares(chunked, split)
    folded = _fold_chunks(chunked, entry)
    if not split:
        # Every key folded in one piece: the chunk state is the final state, and no
        # second shuffle is needed to compose chunks.
        return folded.select(*POS_KEY, *_outputs("st", with_cash))
    chunks = folded.select(*POS_KEY, F.struct(F.col("chunk").alias("chunk"), "st.*").alias("ch"))
    cash = (
        [_zero_units().alias("cu"), _zero_units().alias("cn"), F.lit(None).cast("double").alias("co")]
        if with_cash
        else []
    )
    zero = F.struct(
        F.lit(0).cast("bigint").alias("s"),
        F.lit(0.0).alias("b"),
        F.lit(0.0).alias("r"),
        F.lit(0).cast("bigint").alias("n"),
        F.lit(None).cast("bigint").alias("last"),
        *cash,
    )

    def compose(acc: Column, x: Column) -> Column:
        return _compose(acc, x, with_cash)

    final = chunks.groupBy(*POS_KEY).agg(
        F.aggregate(F.array_sort(F.collect_list("ch")), zero, compose).alias("f")
    )
    return final.select(*POS_KEY, *_outputs("f", with_cash))


def daily_positions(trades: DataFrame, chunk_rows: int | None = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The positions table: one row per key with a trade, flat positions included."""
    return fold_positions(trades.select(*LEDGER_COLUMNS), chunk_rows).select(
        *POS_KEY, "shares", "cost_basis", "realised_pnl"
    )


def positions_with_cash(trades: DataFrame, chunk_rows: int | None = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """The positions table with each position's cash in exact parts, from one fold.

    Summing the parts per desk gives exactly ``desk_cash`` of the same trades, so a
    P&L snapshot needs one pass over the trades, and resent copies need no separate
    de-duplication.
    """
    return fold_positions(trades.select(*CASH_COLUMNS), chunk_rows).select(
        *POS_KEY, "shares", "cost_basis", "realised_pnl", "cash_units", "cash_billionths", "cash_odd"
    )


def positions_as_of(
    trades: DataFrame, cutoff, chunk_rows: int | None = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """Positions from the trades with ``ts_exec`` at or before ``cutoff``, in seq order."""
    done = trades.filter(F.col("ts_exec").isNotNull() & (F.col("ts_exec") <= F.lit(cutoff)))
    return daily_positions(done, chunk_rows)


def net_shares(trades: DataFrame) -> DataFrame:
    """Bought minus sold per key; flat keys stay. Trades must be one row per seq."""
    return (
        trades.withColumn("desk_id", fo.desk_or_default())
        .groupBy(*POS_KEY)
        .agg(F.sum(fo.signed_qty()).cast("bigint").alias("shares"))
    )


# ---------------------------------------------------------------- per-trade history

_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("cost_basis", T.DoubleType()),
        T.StructField("realised_pnl", T.DoubleType()),
        T.StructField("is_buy", T.BooleanType()),
        T.StructField("q", T.LongType()),
    ]
)


# With marks: also each trade's cash flow and the change it makes to the position's
# marked value (shares × the day's mark, or × the basis when the symbol has no mark).
_VALUED_HISTORY_SCHEMA = T.StructType(
    _HISTORY_SCHEMA.fields
    + [T.StructField("flow", T.DoubleType()), T.StructField("mv_change", T.DoubleType())]
)


def book_trade(s: int, b: float, r: float, is_buy: bool, q: int, p: float) -> tuple[int, float, float]:
    """Shares, basis and realised P&L after one more trade."""
    if is_buy:
        held = s + q
        return held, b if held == 0 else (b * s + p * q) / held, r
    held = s - q
    return held, 0.0 if held == 0 else b, r + (p - b) * q


def _replay_partition(batches):
    """State after every trade, for a partition sorted by key, chunk and seq.

    State carries across Arrow batches, so a group may span any number of them and
    memory stays at one batch. Each group starts from its chunk's entry state; a
    repeated seq within a group is applied once.
    """
    prev_group = None
    prev_seq = None
    s, b, r = 0, 0.0, 0.0
    for pdf in batches:
        cols = {c: pdf[c].tolist() for c in pdf.columns}
        valued = "mark" in cols
        keep = []
        shares, basis, realised, changes = [], [], [], []
        groups = zip(cols["trade_date"], cols["desk_id"], cols["symbol"], cols["chunk"])
        for i, group in enumerate(groups):
            seq = cols["seq"][i]
            if group != prev_group:
                prev_group, prev_seq = group, None
                s, b, r = int(cols["s_in"][i]), float(cols["b_in"][i]), float(cols["r_in"][i])
            if seq == prev_seq:
                continue
            prev_seq = seq
            if valued:
                marked = cols["has_mark"][i]
                value_before = s * (cols["mark"][i] if marked else b)
            s, b, r = book_trade(s, b, r, cols["is_buy"][i], cols["q"][i], cols["p"][i])
            keep.append(i)
            shares.append(s)
            basis.append(b + 0.0)
            realised.append(r + 0.0)
            if valued:
                changes.append(s * (cols["mark"][i] if marked else b) - value_before)
        picked = ["trade_date", "seq", "trade_id", "desk_id", "symbol", "is_buy", "q"]
        out = pdf.iloc[keep][picked + (["flow"] if valued else [])]
        out = out.assign(shares=shares, cost_basis=basis, realised_pnl=realised)
        if valued:
            out = out.assign(mv_change=changes)
            yield out[_VALUED_HISTORY_SCHEMA.fieldNames()]
        else:
            yield out[_HISTORY_SCHEMA.fieldNames()]


_ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("chunk", T.LongType()),
        T.StructField("b_in", T.DoubleType()),
        T.StructField("r_in", T.DoubleType()),
    ]
)


def _scan_chunks(pdf: pd.DataFrame) -> pd.DataFrame:
    """Entry basis and realised P&L of each chunk of one key, composing in order."""
    pdf = pdf.sort_values("chunk")
    b, r = 0.0, 0.0
    b_in, r_in = [], []
    for b0, r0, a, c in zip(pdf["b0"].tolist(), pdf["r0"].tolist(), pdf["a"].tolist(), pdf["c"].tolist()):
        b_in.append(b)
        r_in.append(r)
        if b == 0.0:
            r, b = r + r0, b0
        else:
            r, b = r + r0 + c * b, b0 + a * b
    return pd.DataFrame(
        {
            "trade_date": pdf["trade_date"].values,
            "desk_id": pdf["desk_id"].values,
            "symbol": pdf["symbol"].values,
            "chunk": pdf["chunk"].values,
            "b_in": b_in,
            "r_in": r_in,
        }
    )


def _entry_states(chunked: DataFrame, entry: DataFrame) -> DataFrame:
    """(b_in, r_in) for every chunk of a split key: one ordered pass per key over
    its chunk summaries, which number about one per ``chunk_rows`` trades."""
    split_rows = chunked.join(entry.select(*POS_KEY).distinct(), POS_KEY, "left_semi")
    summaries = _fold_chunks(split_rows, entry).select(
        *POS_KEY,
        "chunk",
        F.col("st.b").alias("b0"),
        F.col("st.r").alias("r0"),
        F.col("st.a").alias("a"),
        F.col("st.c").alias("c"),
    )
    return summaries.groupBy(*POS_KEY).applyInPandas(_scan_chunks, _ENTRY_SCHEMA)


def position_history(
    trades: DataFrame,
    chunk_rows: int | None = DEFAULT_CHUNK_ROWS,
    include_trade: bool = False,
    marks: DataFrame | None = None,
) -> DataFrame:
    """State of the position after every trade, one row per trade.

    Trades are hash-partitioned by (key, chunk), sorted within each partition, and
    replayed in one pass per partition; split keys start each chunk from the
    composed state of the chunks before it.

    With ``marks`` (one mid per trade_date and symbol), each row also has the trade's
    cash ``flow`` and ``mv_change``, the change in the position's marked value
    (shares × mark, or × cost basis where the symbol has no mark).
    """
    # Copies of a trade (same trade_date and seq) are identical rows, so each carries
    # its trade_id and the replay keeps the first; no join back to the trades.
    if marks is None:
        book = booked(trades.select(*LEDGER_COLUMNS, "trade_id"), keep=("trade_id",))
    else:
        with_flow = trades.select(*LEDGER_COLUMNS, "trade_id", fo.cash_flow().alias("flow"))
        book = booked(with_flow, keep=("trade_id", "flow"))
    chunked, split = _assign_chunks(book, chunk_rows)
    entry = _chunk_entry_shares(chunked, split)
    if entry is not None:
        states = entry.join(_entry_states(chunked, entry), POS_KEY + ["chunk"], "left")
        chunked = chunked.join(sized_lookup(states), POS_KEY + ["chunk"], "left")
        chunked = chunked.withColumns(
            {
                "s_in": F.coalesce("s_in", F.lit(0).cast("bigint")),
                "b_in": F.coalesce("b_in", F.lit(0.0)),
                "r_in": F.coalesce("r_in", F.lit(0.0)),
            }
        )
    else:
        chunked = chunked.withColumns(
            {"s_in": F.lit(0).cast("bigint"), "b_in": F.lit(0.0), "r_in": F.lit(0.0)}
        )
    schema = _HISTORY_SCHEMA
    if marks is not None:
        lookup = sized_lookup(
            marks.select("trade_date", "symbol", F.col("mid").alias("mark"), F.lit(True).alias("has_mark"))
        )
        chunked = chunked.join(lookup, ["trade_date", "symbol"], "left").withColumn(
            "has_mark", F.coalesce(F.col("has_mark"), F.lit(False))
        )
        schema = _VALUED_HISTORY_SCHEMA
    ordered = chunked.repartition(*POS_KEY, "chunk").sortWithinPartitions(*POS_KEY, "chunk", "seq")
    replayed = ordered.mapInPandas(_replay_partition, schema)
    cols = ["trade_date", "seq", "trade_id", "desk_id", "symbol", "shares", "cost_basis", "realised_pnl"]
    if include_trade:
        cols += ["is_buy", "q"]
    if marks is not None:
        cols += ["flow", "mv_change"]
    return replayed.select(*cols)


# ---------------------------------------------------------------- carried overnight


def carried_positions(trades: DataFrame, chunk_rows: int | None = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Shares and cost basis of every position after each date on which it traded, carried
    over all dates, with that day's cash in exact parts.

    Rows of ``trades`` that share trade_date and seq are copies and count once.
    """
    book = booked(trades.select(*CASH_COLUMNS))
    chunked, _ = _assign_chunks(book, chunk_rows)
    signed = F.when(F.col("is_buy"), F.col("q")).otherwise(-F.col("q"))
    moved = (
        chunked.select(*POS_KEY, "chunk", "seq", signed.alias("dq"))
        .distinct()
        .groupBy(*POS_KEY, "chunk")
        .agg(F.sum("dq").alias("dq"))
    )
    earlier = Window.partitionBy(*BOOK_KEY).orderBy("trade_date", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    entry = moved.select(*POS_KEY, "chunk", F.coalesce(F.sum("dq").over(earlier), F.lit(0)).cast("bigint").alias("s_in"))
    folded = _fold_chunks(chunked, entry)

    pieces = F.sort_array(F.collect_list(F.struct("trade_date", "chunk", "st.s", "st.b", "st.a")))
    start = F.struct(F.lit(0.0).alias("basis"), F.array().cast("array<struct<trade_date:date,shares:bigint,cost_basis:double>>").alias("days"))

    def carry(acc: Column, x: Column) -> Column:
        basis = F.when(acc["basis"] == 0.0, x["b"]).otherwise(x["b"] + x["a"] * acc["basis"])
        day = F.struct(x["trade_date"].alias("trade_date"), x["s"].alias("shares"), basis.alias("cost_basis"))
        return F.struct(basis.alias("basis"), F.array_append(acc["days"], day).alias("days"))

    states = folded.groupBy(*BOOK_KEY).agg(F.aggregate(pieces, start, carry, lambda acc: acc["days"]).alias("states"))
    # Of a date's pieces the last one holds its close.
    closes = F.filter("states", lambda x, i: ~x["trade_date"].eqNullSafe(F.get("states", i + 1)["trade_date"]))
    positions = states.select(*BOOK_KEY, F.explode(closes).alias("state")).select(*BOOK_KEY, "state.*")
    cash = folded.groupBy(*POS_KEY).agg(*(F.sum(f"st.{c}").alias(c) for c in ("cu", "cn", "co")))
    return positions.join(cash, POS_KEY)


# ---------------------------------------------------------------- cash


def trade_cash_flow(trades: DataFrame) -> DataFrame:
    return trades.select(
        "trade_date",
        "seq",
        "trade_id",
        fo.desk_or_default().alias("desk_id"),
        fo.cash_flow().alias("flow"),
    )


def desk_cash(trades: DataFrame) -> DataFrame:
    """End-of-day cash per desk: an exact, order-free sum of trade cash flows."""
    return (
        trade_cash_flow(trades)
        .groupBy(*DESK_KEY)
        .agg(exact_sum(F.col("flow")).alias("cash"))
    )


def running_cash(trades: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Desk cash after every trade, in seq order within each day.

    A desk-day can hold half of a day's trades, so the running sum is cut into seq
    ranges of about ``chunk_rows`` trades: each range gets the exact total of the ranges
    before it, then a bounded window adds its own trades. Sums are exact, so the last row of a
    desk-day equals ``desk_cash``; from a NaN price on, cash is NaN.
    """
    flows = running_total(trade_cash_flow(trades), "flow", chunk_rows)
    return flows.select("trade_date", "seq", "desk_id", "flow", F.col("total").alias("cash"))


def running_total(rows: DataFrame, value: str, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``rows`` with ``total``, the exact running sum of ``value`` per (trade_date,
    desk_id) in seq order; rows must be one per trade_date and seq.

    A desk's day is cut into seq ranges as ``_chunk_plan`` cuts positions, so no window holds
    more than twice ``chunk_rows`` rows, wherever the seqs lie; ``_chunk`` tells a row's range.
    Terms are summed as exact parts, so the total after the last row equals ``exact_sum`` of
    all terms; from the first NaN or infinite term on, the total is that, too.
    """
    units, billionths, odd = money_parts(F.col(value))
    parts = rows.withColumns(
        {
            "_slot": F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint"),
            "_u": units,
            "_b": billionths,
            "_o": odd,
        }
    )
    sums = parts.groupBy(*DESK_KEY, "_slot").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_u").alias("tu"), F.sum("_b").alias("tb"), F.sum("_o").alias("to")
    )
    earlier = Window.partitionBy(*DESK_KEY).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n").over(earlier), F.lit(0))
    slots = sums.select(
        *DESK_KEY,
        "_slot",
        F.floor(before / F.lit(chunk_rows)).cast("bigint").alias("_chunk"),
        F.sum("tu").over(earlier).alias("ou"),
        F.sum("tb").over(earlier).alias("ob"),
        F.sum("to").over(earlier).alias("oo"),
    )
    # A range starts from the total before its first slot.
    chunk = Window.partitionBy(*DESK_KEY, "_chunk").orderBy("_slot").rowsBetween(Window.unboundedPreceding, 0)
    offsets = slots.withColumns({c: F.first(c).over(chunk) for c in ("ou", "ob", "oo")})
    within = Window.partitionBy(*DESK_KEY, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    zero = F.lit(0).cast("decimal(38,0)")
    odd_in = F.sum("_o").over(within)
    odd_total = F.when(F.col("oo").isNull() & odd_in.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("oo"), F.lit(0.0)) + F.coalesce(odd_in, F.lit(0.0))
    )
    total = from_parts(
        F.coalesce(F.col("ou"), zero) + F.coalesce(F.sum("_u").over(within), zero),
        F.coalesce(F.col("ob"), zero) + F.coalesce(F.sum("_b").over(within), zero),
        odd_total,
    )
    return parts.join(offsets, DESK_KEY + ["_slot"], "inner").select(*rows.columns, "_chunk", total.alias("total"))
