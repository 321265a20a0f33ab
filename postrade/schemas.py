"""Declared schemas of the input tables and of every published table.

Types are never inferred: readers apply these schemas so that a missing field reads
as null and a stray field is ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_FLOW = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("limit_px", T.DoubleType()),
        T.StructField("slippage", T.DoubleType()),
        T.StructField("ts_created", T.TimestampNTZType()),
    ]
)

EXECUTIONS = T.StructType(
    [
        T.StructField("trade_id", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty_exec", T.LongType()),
        T.StructField("px_exec", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("ts_exec", T.TimestampNTZType()),
    ]
)

QUOTE_TICKS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("mid", T.DoubleType()),
        T.StructField("log_return", T.DoubleType()),
    ]
)

EOD_MARKS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("mid", T.DoubleType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("home_desk", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

SEGMENT_PARAMS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("mean_orders_per_day", T.DoubleType()),
        T.StructField("size_mu", T.DoubleType()),
        T.StructField("size_sigma", T.DoubleType()),
        T.StructField("population", T.LongType()),
    ]
)

BLOTTER_LINES = T.StructType(
    [
        T.StructField("ticket_id", T.StringType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("minute_offset", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("ref_px", T.DoubleType()),
        T.StructField("limit_offset", T.DoubleType()),
        T.StructField("memo", T.StringType()),
    ]
)

INPUT_TABLES = {
    "order_flow": ORDER_FLOW,
    "executions": EXECUTIONS,
    "quote_ticks": QUOTE_TICKS,
    "eod_marks": EOD_MARKS,
    "accounts": ACCOUNTS,
    "segment_params": SEGMENT_PARAMS,
    "blotter_lines": BLOTTER_LINES,
}

# Published tables. Column order here is the order written to JSON lines and CSV.
ORDERS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("order_type", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("limit_px", T.DoubleType()),
        T.StructField("slippage", T.DoubleType()),
        T.StructField("ts_created", T.TimestampNTZType()),
    ]
)

TRADES = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("seq", T.LongType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("side", T.StringType()),
        T.StructField("qty_exec", T.LongType()),
        T.StructField("px_exec", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("ts_exec", T.TimestampNTZType()),
    ]
)

POSITIONS = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("shares", T.LongType()),
        T.StructField("cost_basis", T.DoubleType()),
        T.StructField("realised_pnl", T.DoubleType()),
    ]
)

PNL = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("desk_id", T.StringType()),
        T.StructField("cash", T.DoubleType()),
        T.StructField("unreal_pnl", T.DoubleType()),
        T.StructField("realised_pnl", T.DoubleType()),
        T.StructField("total_pnl", T.DoubleType()),
        T.StructField("gross_exposure", T.DoubleType()),
        T.StructField("num_positions", T.LongType()),
        T.StructField("net_pnl", T.DoubleType()),
    ]
)

MANIFEST_ROWS = T.StructType(
    [
        T.StructField("orders", T.LongType()),
        T.StructField("trades", T.LongType()),
        T.StructField("positions", T.LongType()),
        T.StructField("pnl", T.LongType()),
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("rows", MANIFEST_ROWS),
        T.StructField("seed", T.LongType()),
        T.StructField("engine_version", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

DAY_TABLES = {"orders": ORDERS, "trades": TRADES, "positions": POSITIONS, "pnl": PNL}

DAY_SUMMARY = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("trades", T.LongType()),
        T.StructField("realised_pnl", T.DoubleType()),
        T.StructField("unreal_pnl", T.DoubleType()),
        T.StructField("cash", T.DoubleType()),
    ]
)


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema minus the named fields."""
    return T.StructType([f for f in schema.fields if f.name not in names])
