"""Manual blotter tickets: event times, limits from offsets, and orders.

A ticket's date text is valid when it is a real calendar date written as a
four-digit year, a one- or two-digit month and day, separated by '-'. Its minute
offset is valid in [0, 390). Tickets with both valid become orders shaped like the
order feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postrade.functions import orders as fo
from postrade.functions.ids import uuid_from_key
from postrade.operators.fills import ORDER_COLUMNS
from postrade.operators.market import SESSION_MINUTES, session_time
from postrade.operators.ranking import rank_within

DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DEFAULT_REF_PX = 100.0


def parse_date_text(text):
    """The date of ``text`` when valid, else null."""
    return F.when(F.coalesce(text.rlike(DATE_TEXT_PATTERN), F.lit(False)), F.try_to_date(text, "yyyy-M-d"))


def session_timestamps(tickets: DataFrame) -> DataFrame:
    date = parse_date_text(F.col("date_text"))
    offset = F.col("minute_offset")
    offset_ok = F.coalesce((offset >= 0) & (offset < SESSION_MINUTES), F.lit(False))
    status = (
        F.when(date.isNull(), F.lit("BAD_DATE"))
        .when(~offset_ok, F.lit("BAD_OFFSET"))
        .otherwise(F.lit("OK"))
    )
    return (
        tickets.withColumn("trade_date", date)
        .withColumn("status", status)
        .withColumn(
            "ts",
            F.when(F.col("status") == "OK", session_time(F.col("trade_date"), offset.cast("int"))),
        )
    )


def limit_from_offset(tickets: DataFrame) -> DataFrame:
    """Type and side normalised, ref_px defaulted, limit = ref × (1 ± |offset|) on LMT."""
    order_type = fo.norm_order_type()
    side = fo.norm_side()
    ref = F.coalesce(F.col("ref_px"), F.lit(DEFAULT_REF_PX))
    off = F.abs(F.col("limit_offset"))
    limit = F.when(
        order_type == F.lit("LMT"),
        F.when(side == F.lit("BUY"), ref * (F.lit(1.0) + off)).otherwise(ref * (F.lit(1.0) - off)),
    )
    return tickets.withColumns(
        {"order_type": order_type, "side": side, "ref_px": ref, "limit_px": limit}
    )


def blotter_orders(tickets: DataFrame, seed: int = 0) -> DataFrame:
    """Valid tickets as orders, numbered 1.. within each date by time then ticket id."""
    timed = session_timestamps(tickets).filter(F.col("status") == "OK")
    shaped = limit_from_offset(timed).select(
        "ticket_id",
        "trade_date",
        F.col("ts").alias("ts_created"),
        "client_id",
        "desk_id",
        "symbol",
        "side",
        "order_type",
        "qty",
        "limit_px",
        F.lit(None).cast("double").alias("slippage"),
    )
    ranked = rank_within(shaped, ["trade_date"], "ts_created", "ticket_id", "seq")
    return ranked.withColumn(
        "order_id", uuid_from_key(seed, "blotter", "trade_date", "seq")
    ).select("ticket_id", *ORDER_COLUMNS)
