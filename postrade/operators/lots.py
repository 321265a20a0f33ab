"""Tax lots: every sale matched with the purchase it belongs to, first in, first out.

Of a desk's symbol the k-th share ever bought belongs to the k-th share ever sold, whichever
came first. So purchases and sales each lie end to end on a line of share numbers, and two
trades match where they overlap there.

A position that trades for years can't be matched in one task. Positions of more than
``chunk_rows`` trades are cut into runs of that many trades. Where a run begins on the line
follows from the runs' totals, and all these places cut the line into slices that hold at
most one run's purchases and sales each. Slices are matched independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postrade.functions import orders as fo
from postrade.operators.joins import sized_lookup
from postrade.operators.ledger import BOOK_KEY, DEFAULT_CHUNK_ROWS


def _side_total(bought: bool) -> Column:
    return F.sum(F.when(F.col("bought") == bought, F.col("shares")).otherwise(0))


def _whole(moves: DataFrame) -> DataFrame:
    """Positions matched in one run; their line is cut only where one side ends."""
    key = Window.partitionBy(*BOOK_KEY)
    matched = F.least(_side_total(True).over(key), _side_total(False).over(key))
    zero = F.lit(0).cast("bigint")
    return moves.withColumns({"run": zero, "start": zero, "cuts": F.array(matched)})


def _in_runs(moves: DataFrame, chunk_rows: int) -> DataFrame:
    """Trades with their run, the share number at which it begins on the trade's side, and
    the places inside it where the line is cut."""
    slot = F.floor(F.col("seq") / F.lit(chunk_rows)).cast("bigint")
    moves = moves.withColumn("slot", slot)
    by_time = Window.partitionBy(*BOOK_KEY).orderBy("trade_date", "slot").rowsBetween(Window.unboundedPreceding, 0)
    slots = moves.groupBy(*BOOK_KEY, "trade_date", "slot").agg(
        F.count(F.lit(1)).alias("n"), _side_total(True).alias("buys"), _side_total(False).alias("sales")
    )
    slots = slots.withColumn("run", F.floor((F.sum("n").over(by_time) - F.col("n")) / F.lit(chunk_rows)).cast("bigint"))

    in_order = Window.partitionBy(*BOOK_KEY).orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
    ends = slots.groupBy(*BOOK_KEY, "run").agg(F.sum("buys").alias("buys"), F.sum("sales").alias("sales"))
    ends = ends.withColumns({"bought_by": F.sum("buys").over(in_order), "sold_by": F.sum("sales").over(in_order)})
    places = F.array_union(F.collect_set("bought_by"), F.collect_set("sold_by"))
    lines = ends.groupBy(*BOOK_KEY).agg(places.alias("places"))

    def cuts(start: Column, end: Column) -> Column:
        return F.filter("places", lambda x: (x > start) & (x < end))

    buys_from, sales_from = F.col("bought_by") - F.col("buys"), F.col("sold_by") - F.col("sales")
    runs = ends.join(lines, BOOK_KEY).select(
        *BOOK_KEY,
        "run",
        F.struct(buys_from.alias("start"), cuts(buys_from, F.col("bought_by")).alias("cuts")).alias("of_buys"),
        F.struct(sales_from.alias("start"), cuts(sales_from, F.col("sold_by")).alias("cuts")).alias("of_sales"),
    )
    plan = slots.select(*BOOK_KEY, "trade_date", "slot", "run").join(runs, [*BOOK_KEY, "run"])
    placed = moves.join(sized_lookup(plan), [*BOOK_KEY, "trade_date", "slot"])
    own = F.when(F.col("bought"), F.col("of_buys")).otherwise(F.col("of_sales"))
    return placed.withColumn("own", own).select(*BOOK_KEY, "trade_date", "seq", "bought", "shares", "px_exec", "run", "own.*")


def _match(placed: DataFrame) -> DataFrame:
    """Stretches of the line with the purchase and the sale that lie there, either null."""
    run = Window.partitionBy(*BOOK_KEY, "run", "bought").orderBy("trade_date", "seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("to", F.col("start") + F.sum("shares").over(run))
    placed = placed.withColumn("from", F.col("to") - F.col("shares"))
    inside = F.filter("cuts", lambda c: (c > F.col("from")) & (c < F.col("to")))
    pieces = placed.withColumn("at", F.explode(F.concat(F.array("from"), inside))).select(
        *BOOK_KEY,
        "at",
        F.coalesce(F.array_max(F.filter("cuts", lambda c: c <= F.col("at"))), F.col("start")).alias("slice"),
        F.least("to", F.array_min(F.filter("cuts", lambda c: c > F.col("at")))).alias("end"),
        "bought",
        F.struct("trade_date", "seq", "px_exec").alias("trade"),
    )
    # Both sides cover a slice from end to end, or one of them has no trade there.
    line = Window.partitionBy(*BOOK_KEY, "slice").orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    return pieces.select(
        *BOOK_KEY,
        F.last(F.when(F.col("bought"), F.col("trade")), ignorenulls=True).over(so_far).alias("buy"),
        F.last(F.when(~F.col("bought"), F.col("trade")), ignorenulls=True).over(so_far).alias("sale"),
        (F.coalesce(F.lead("at").over(line), F.col("end")) - F.col("at")).alias("shares"),
    ).where("shares > 0")


def tax_lots(trades: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per pair of trades with matched shares, and one per trade with open shares.

    ``trades`` must be one row per trade_date and seq. The earlier trade of a pair opens the
    lot and the later one closes it; ``side`` is LONG if the opening trade bought. ``gain``
    is what the shares sold for above their purchase, without fees. Open lots have no closing
    trade and no gain. A negative quantity trades the other way; zero trades nothing.
    """
    signed = fo.signed_qty()
    moves = trades.select(
        fo.desk_or_default().alias("desk_id"),
        "symbol",
        "trade_date",
        "seq",
        (signed > 0).alias("bought"),
        F.abs(signed).cast("bigint").alias("shares"),
        "px_exec",
    ).where("shares > 0")
    large = sized_lookup(moves.groupBy(*BOOK_KEY).count().where(F.col("count") > chunk_rows).select(*BOOK_KEY))
    split = not large.isEmpty()
    if split:
        matched = _match(_whole(moves.join(large, BOOK_KEY, "left_anti"))).unionByName(
            _match(_in_runs(moves.join(large, BOOK_KEY, "left_semi"), chunk_rows))
        )
        # A lot that lies across a cut was found in parts.
        matched = matched.groupBy(*BOOK_KEY, "buy", "sale").agg(F.sum("shares").cast("bigint").alias("shares"))
    else:
        matched = _match(_whole(moves))
    opened = F.least("buy", "sale")
    closed = F.when(F.col("buy").isNotNull() & F.col("sale").isNotNull(), F.greatest("buy", "sale"))
    bought_first = F.col("sale").isNull() | (F.col("buy") < F.col("sale"))
    return matched.withColumns({"opened": opened, "closed": closed}).select(
        *BOOK_KEY,
        F.col("opened.trade_date").alias("open_date"),
        F.col("opened.seq").alias("open_seq"),
        F.col("closed.trade_date").alias("close_date"),
        F.col("closed.seq").alias("close_seq"),
        F.when(bought_first, "LONG").otherwise("SHORT").alias("side"),
        "shares",
        fo.no_negative_zero(F.col("shares") * (F.col("sale.px_exec") - F.col("buy.px_exec"))).alias("gain"),
    )
