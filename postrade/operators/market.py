"""Quote-feed operators: price paths, pivots, the session spine and quote quality.

The session runs 09:30 to 16:00 on zone-less clocks; minute ``m`` of a day is
``trade_date 09:30 + m minutes``. There is no trading calendar: any date present
in the quotes counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postrade.operators.joins import sized_lookup

DAY_KEY = ["trade_date", "symbol"]
SESSION_OPEN_MINUTE = 9 * 60 + 30
SESSION_MINUTES = 390
TRADING_DAYS_PER_YEAR = 252
DEFAULT_WIDE_SYMBOLS = ["BDC7", "BFR3", "BGN2"]


def session_time(trade_date: Column, minute: Column) -> Column:
    """trade_date at 09:30 plus ``minute`` minutes, zone-less."""
    return F.timestamp_add(
        "MINUTE", minute + F.lit(SESSION_OPEN_MINUTE), trade_date.cast("timestamp_ntz")
    )


def minute_of_day(ts: Column) -> Column:
    return F.hour(ts) * 60 + F.minute(ts)


def in_session(ts: Column) -> Column:
    m = minute_of_day(ts)
    return (m >= SESSION_OPEN_MINUTE) & (m < SESSION_OPEN_MINUTE + SESSION_MINUTES)


def compound_returns(quotes: DataFrame, start: float = 100.0, scale: float = 1.0) -> DataFrame:
    """Price path per symbol-day: start × exp(scale × running sum of log returns).

    Returns of rows sharing a ts add together; the day's first ts counts 0 and null
    returns count 0, while a NaN return makes that price and later ones NaN. Returns
    are summed per ts first, so each window partition holds at most one row per
    minute of the day.
    """
    per_ts = (
        quotes.distinct()
        .groupBy(*DAY_KEY, "ts")
        .agg(F.sum(F.coalesce(F.col("log_return"), F.lit(0.0))).alias("ret"))
    )
    by_time = Window.partitionBy(*DAY_KEY).orderBy("ts")
    counted = per_ts.withColumn(
        "ret", F.when(F.row_number().over(by_time) == 1, F.lit(0.0)).otherwise(F.col("ret"))
    )
    path = F.sum("ret").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return counted.select(
        *DAY_KEY, "ts", (F.lit(float(start)) * F.exp(F.lit(float(scale)) * path)).alias("price")
    )


def standardised_scale(annual_vol: float, minutes: int = SESSION_MINUTES) -> float:
    """Scale turning unit-variance minute shocks into returns of ``annual_vol``."""
    return annual_vol * math.sqrt(1.0 / (TRADING_DAYS_PER_YEAR * minutes))


def quotes_wide(quotes: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Time × symbol matrix of the largest non-null mid at each ts (NaN ranks highest)."""
    symbols = list(symbols or DEFAULT_WIDE_SYMBOLS)
    return (
        quotes.filter(F.col("symbol").isin(*symbols))
        .groupBy("trade_date", "ts")
        .pivot("symbol", symbols)
        .agg(F.max("mid"))
        .select("trade_date", "ts", *symbols)
    )


def quotes_long(wide: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Matrix back to long quotes, one row per non-null cell; NaN kept."""
    symbols = list(symbols or [c for c in wide.columns if c not in ("trade_date", "ts")])
    return (
        wide.unpivot(["trade_date", "ts"], symbols, "symbol", "mid")
        .filter(F.col("mid").isNotNull())
        .select("trade_date", "ts", "symbol", "mid")
    )


def session_grid(quotes: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """One row per quoted symbol-day and session minute."""
    days = quotes.select(*DAY_KEY).distinct()
    grid = days.withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))))
    return grid.select(*DAY_KEY, "minute", session_time(F.col("trade_date"), F.col("minute")).alias("ts"))


def missing_bars(quotes: DataFrame) -> DataFrame:
    """Session minutes without a usable quote, per symbol-day, and the first of them.

    No spine is built: the quoted minutes of a day are ranked (at most 390 per
    symbol-day), and the first missing minute is the first rank whose minute runs
    ahead of it.
    """
    days = quotes.select(*DAY_KEY).distinct()
    minute = minute_of_day(F.col("ts")) - F.lit(SESSION_OPEN_MINUTE)
    quoted = (
        quotes.filter(F.col("mid").isNotNull())
        .select(*DAY_KEY, "ts", minute.alias("m"))
        .filter(
            (F.col("m") >= 0)
            & (F.col("m") < SESSION_MINUTES)
            & (session_time(F.col("trade_date"), F.col("m")) == F.col("ts"))
        )
        .select(*DAY_KEY, "m")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*DAY_KEY).orderBy("m")) - 1
    per_day = (
        quoted.withColumn("rk", rank)
        .groupBy(*DAY_KEY)
        .agg(
            F.count(F.lit(1)).alias("bars_quoted"),
            F.min(F.when(F.col("m") > F.col("rk"), F.col("rk"))).alias("gap"),
        )
    )
    out = days.join(per_day, DAY_KEY, "left")
    bars = F.coalesce(F.col("bars_quoted"), F.lit(0).cast("bigint"))
    first = F.when(bars < SESSION_MINUTES, F.coalesce(F.col("gap"), bars))
    return out.select(
        *DAY_KEY,
        bars.alias("bars_quoted"),
        (F.lit(SESSION_MINUTES) - bars).cast("bigint").alias("bars_missing"),
        session_time(F.col("trade_date"), first.cast("int")).alias("first_missing"),
    )


def realised_volatility(quotes: DataFrame) -> DataFrame:
    """Annualised sample volatility of each symbol-day's quoted log returns.

    The day's earliest-ts rows are left out (their return reaches back to the prior
    close); null and NaN returns are skipped; vol is null under two returns.
    """
    rows = quotes.distinct()
    first = rows.groupBy(*DAY_KEY).agg(F.min("ts").alias("first_ts"))
    used = rows.join(first, DAY_KEY, "inner").filter(
        (F.col("ts") > F.col("first_ts"))
        & F.col("log_return").isNotNull()
        & ~F.isnan(F.col("log_return"))
    )
    stats = used.groupBy(*DAY_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("log_return").alias("sd")
    )
    annual = math.sqrt(TRADING_DAYS_PER_YEAR * SESSION_MINUTES)
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    return first.select(*DAY_KEY).join(stats, DAY_KEY, "left").select(
        *DAY_KEY, n.alias("n"), F.when(n >= 2, F.col("sd") * F.lit(annual)).alias("vol")
    )


def quote_quality(quotes: DataFrame) -> DataFrame:
    """Repeats, conflicting prints, null and NaN mids and off-session prints per symbol-day."""
    distinct_rows = quotes.groupBy(*DAY_KEY, "ts", "mid", "log_return").agg(
        F.count(F.lit(1)).alias("c")
    )
    per_ts = distinct_rows.groupBy(*DAY_KEY, "ts").agg(
        F.sum("c").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("mid").alias("mids"),
        F.sum(F.when(F.col("mid").isNull(), F.col("c")).otherwise(0)).alias("null_mids"),
        F.sum(F.when(F.isnan(F.col("mid")), F.col("c")).otherwise(0)).alias("nan_mids"),
    )
    outside = ~in_session(F.col("ts"))
    return per_ts.groupBy(*DAY_KEY).agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.count(F.when(F.col("mids") >= 2, F.lit(1))).alias("conflicting_ts"),
        F.sum("null_mids").cast("bigint").alias("null_mids"),
        F.sum("nan_mids").cast("bigint").alias("nan_mids"),
        F.sum(F.when(outside, F.col("rows")).otherwise(0)).cast("bigint").alias("outside_session"),
    )


def usable(mid: Column) -> Column:
    """A mid that can price something: neither null nor NaN."""
    return mid.isNotNull() & ~F.isnan(mid)


def price_bars(quotes: DataFrame) -> DataFrame:
    """The complete minute frame of every symbol-day with a usable quote: 390 bars.

    A bar takes the latest usable quote of its date at or before its time, pre-open quotes
    included; bars before the first one take that first quote. Quotes at the same time
    resolve to the largest mid. ``quoted_at`` is the time of the quote taken.

    Quotes are first reduced to the last one for each bar, map-side, so a symbol-day
    crosses the network as some 390 rows however often it was quoted; each of these then
    fills the bars up to the next.
    """
    seconds = F.timestamp_diff("SECOND", session_time(F.col("trade_date"), F.lit(0)), F.col("ts"))
    # A fraction of a second past the minute belongs to the next bar, too.
    late = F.col("ts") > F.timestamp_add("SECOND", F.floor(seconds / 60).cast("int") * 60, session_time(F.col("trade_date"), F.lit(0)))
    bar = F.least(F.greatest(F.floor(seconds / 60) + late.cast("int"), F.lit(0)), F.lit(SESSION_MINUTES)).cast("int")
    per_bar = (
        quotes.where(usable(F.col("mid")))
        .select(*DAY_KEY, bar.alias("bar"), "ts", "mid")
        .groupBy(*DAY_KEY, "bar")
        .agg(
            F.max(F.struct("ts", "mid")).alias("latest"),
            F.min(F.struct("ts", (-F.col("mid")).alias("down"))).alias("first"),
        )
    )
    by_time = Window.partitionBy(*DAY_KEY).orderBy("bar")
    ordered = per_bar.withColumns(
        {"next_bar": F.lead("bar").over(by_time), "opening": F.row_number().over(by_time) == 1}
    )
    first = F.struct(F.col("first.ts").alias("ts"), (-F.col("first.down")).alias("mid"))
    before = F.struct(F.lit(0).alias("from"), F.col("bar").alias("to"), first.alias("quote"))
    until = F.coalesce("next_bar", F.lit(SESSION_MINUTES))
    after = F.struct(F.col("bar").alias("from"), until.alias("to"), F.col("latest").alias("quote"))
    spans = ordered.select(*DAY_KEY, F.explode(F.when(F.col("opening"), F.array(before, after)).otherwise(F.array(after))).alias("span"))
    bars = spans.where("span.from < span.to").select(
        *DAY_KEY, "span.quote", F.explode(F.sequence(F.col("span.from"), F.col("span.to") - 1)).alias("bar")
    )
    return bars.select(
        *DAY_KEY,
        session_time(F.col("trade_date"), F.col("bar")).alias("ts"),
        F.col("quote.mid").alias("mid"),
        F.col("quote.ts").alias("quoted_at"),
    )


def latest_mids(rows: DataFrame, quotes: DataFrame, time: str, name: str) -> DataFrame:
    """``rows`` with ``name``: the latest usable mid of their trade_date and symbol at or
    before ``time``; without one, or without a time, the date's first usable mid.

    Of quotes at the same time the largest mid counts. A symbol may hold a large share of a
    day's rows and quotes, so each minute is searched by itself, starting from the last mid
    of the minutes before it.
    """
    quotes = quotes.where(usable(F.col("mid"))).select(*DAY_KEY, "ts", "mid")
    nothing = F.lit(None)
    asked = rows.where(F.col(time).isNotNull())
    events = quotes.select(*DAY_KEY, "ts", F.lit(1).alias("kind"), "mid", nothing.cast(rows.schema).alias("row")).unionByName(
        asked.select(*DAY_KEY, F.col(time).alias("ts"), F.lit(2).alias("kind"), nothing.cast("double").alias("mid"), F.struct(*rows.columns).alias("row"))
    )
    minute = F.date_trunc("minute", "ts").cast("timestamp_ntz")
    ends = events.groupBy(*DAY_KEY, minute.alias("ts")).agg(F.max(F.when(F.col("kind") == 1, F.struct(F.col("ts").alias("at"), "mid"))).alias("end"))
    before = Window.partitionBy(*DAY_KEY).orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *DAY_KEY, "ts", F.lit(0).alias("kind"), F.last("end", ignorenulls=True).over(before)["mid"].alias("mid"), nothing.cast(rows.schema).alias("row")
    )
    so_far = Window.partitionBy(*DAY_KEY, "minute").orderBy("ts", "kind", "mid").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        events.unionByName(carried)
        .withColumn("minute", minute)
        .withColumn("latest", F.last("mid", ignorenulls=True).over(so_far))
        .where("kind = 2")
        .select("row.*", F.col("latest").alias(name))
    )
    unasked = rows.where(F.col(time).isNull()).withColumn(name, nothing.cast("double"))
    first = quotes.groupBy(*DAY_KEY).agg(F.min(F.struct("ts", (-F.col("mid")).alias("down"))).alias("first"))
    first = sized_lookup(first.select(*DAY_KEY, (-F.col("first.down")).alias("_first")))
    joined = found.unionByName(unasked).join(first, DAY_KEY, "left")
    return joined.select(*rows.columns, F.coalesce(name, "_first").alias(name))
