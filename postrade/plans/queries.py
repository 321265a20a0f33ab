"""Runnable jobs over a folder of input tables.

Each function takes a SparkSession and the folder holding the input tables
(``order_flow.parquet``, ``executions.parquet``, ...) and returns a DataFrame.
Jobs that publish or stream write into a fresh folder under the session's shared
``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postrade import schemas
from postrade.functions import orders as fo
from postrade.functions.ids import uuid_from_key
from postrade.functions.money import exact_sum
from postrade.operators import (
    activity,
    blotter,
    books,
    digest,
    fills,
    ledger,
    lots,
    market,
    valuation,
)
from postrade.plans import settle
from postrade.streaming import jobs as streams
from postrade.session import fresh_folder
from postrade.sources import published, sinks
from postrade.sources import tables as src

SEED = 42
# A moment inside the last session of the data: earlier days count whole.
AS_OF_CUTOFF = dt.datetime(2026, 3, 27, 12, 0, 0)


# ---------------------------------------------------------------- shared inputs


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return fills.opening_prices(src.quote_ticks(spark, root))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return fills.label_orders(src.orders_once(spark, root), _prices(spark, root))


def _engine_trades(spark: SparkSession, root: str) -> DataFrame:
    return fills.fill_orders(src.orders_once(spark, root), _prices(spark, root), seed=SEED)


def _exec_positions(spark: SparkSession, root: str) -> DataFrame:
    # The fold books each seq once, so repeated rows need no de-duplication shuffle.
    return ledger.daily_positions(src.executions(spark, root))


def _engine_trades_with_copies(spark: SparkSession, root: str) -> DataFrame:
    """Filled orders with resent copies kept (one trade per copy), for the ledger,
    which books each seq once; fills are per row, so a copy fills as its original."""
    return fills.fill_orders(src.order_flow(spark, root), _prices(spark, root), seed=SEED)


def _stored(frame: DataFrame, label: str) -> DataFrame:
    path = fresh_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _settle_tables(spark: SparkSession, root: str, copies: bool = False) -> dict[str, DataFrame]:
    """Orders, trades, positions and P&L as a settlement run builds them.

    With ``copies``, orders and trades keep the rows that were sent again, for a writer that
    drops them itself: then neither crosses the network before it is written.
    """
    orders = src.order_flow(spark, root) if copies else src.orders_once(spark, root)
    prices = _prices(spark, root)
    # Several tables and the list of dates are worked out from these, so they are stored.
    trades = fills.fill_orders(orders, prices, seed=SEED)
    if copies:
        booked = trades.dropDuplicates(src.ORDER_KEY)
    else:
        booked = trades = _stored(trades, "trades")
    positions = _stored(ledger.daily_positions(trades), "positions")
    pnl = _stored(settle.settled_pnl(booked, positions, prices, settle.desk_spine(orders)), "pnl")
    return {
        "orders": orders.select(*schemas.ORDERS.fieldNames()),
        "trades": trades,
        "positions": positions,
        "pnl": pnl.select(*schemas.PNL.fieldNames()),
    }


# ---------------------------------------------------------------- fills


def normalize_orders(spark, root):
    return fills.normalize_orders(src.orders_once(spark, root))


def opening_prices(spark, root):
    return _prices(spark, root)


def attach_prices(spark, root):
    return fills.attach_prices(src.orders_once(spark, root), _prices(spark, root))


def order_status(spark, root):
    return fills.order_status(_labelled(spark, root))


def fill_market(spark, root):
    return fills.fill_market(_labelled(spark, root))


def fill_limit(spark, root):
    return fills.fill_limit(_labelled(spark, root))


def fill_unpriced_limit(spark, root):
    return fills.fill_unpriced_limit(_labelled(spark, root))


def to_trades(spark, root):
    return fills.to_trades(_labelled(spark, root))


def fill_orders(spark, root):
    return _engine_trades(spark, root)


def commission(spark, root):
    return fills.commission_of(_engine_trades(spark, root))


def order_status_counts(spark, root):
    return activity.order_status_counts(_labelled(spark, root))


def assign_ids(spark, root):
    keys = src.order_flow(spark, root).select("trade_date", "seq").distinct()
    return keys.withColumn("uid", uuid_from_key(SEED, "order", "trade_date", "seq"))


# ---------------------------------------------------------------- ledger


def daily_positions(spark, root):
    return _exec_positions(spark, root)


def net_shares(spark, root):
    return ledger.net_shares(src.executions_once(spark, root, ["desk_id", "symbol", "side", "qty_exec"]))


def cost_basis(spark, root):
    return _exec_positions(spark, root).select(*ledger.POS_KEY, "cost_basis")


def realised_pnl(spark, root):
    return _exec_positions(spark, root).select(*ledger.POS_KEY, "realised_pnl")


def position_history(spark, root):
    return ledger.position_history(src.executions(spark, root))


def positions_as_of(spark, root):
    return ledger.positions_as_of(src.executions(spark, root), AS_OF_CUTOFF)


def trade_cash_flow(spark, root):
    return ledger.trade_cash_flow(src.executions_once(spark, root))


def desk_cash(spark, root):
    return ledger.desk_cash(src.executions_once(spark, root, ledger.CASH_COLUMNS + ["trade_id"]))


def running_cash(spark, root):
    return ledger.running_cash(src.executions_once(spark, root))


def position_count(spark, root):
    return valuation.position_count(src.executions(spark, root))


def firm_positions(spark, root):
    return activity.firm_positions(_exec_positions(spark, root))


def hot_key_profile(spark, root):
    return ledger.key_load(src.executions(spark, root))


def position_extremes(spark, root):
    return activity.position_extremes(ledger.position_history(src.executions(spark, root)))


# ---------------------------------------------------------------- valuation


def _marked(spark, root):
    return valuation.mark_positions(_exec_positions(spark, root), src.eod_marks_once(spark, root))


def mark_positions(spark, root):
    return _marked(spark, root)


def unrealised_pnl(spark, root):
    return valuation.unrealised_pnl(_marked(spark, root))


def gross_exposure(spark, root):
    return valuation.gross_exposure(_marked(spark, root))


def pnl_snapshot(spark, root):
    return valuation.desk_pnl(src.executions(spark, root), src.eod_marks_once(spark, root))


def pnl_at_close(spark, root):
    return valuation.desk_pnl(_engine_trades_with_copies(spark, root), src.eod_marks_once(spark, root))


def pnl_as_of(spark, root):
    trades = src.executions(spark, root).filter(
        F.col("ts_exec").isNotNull() & (F.col("ts_exec") <= F.lit(AS_OF_CUTOFF))
    )
    quotes = src.quote_ticks(spark, root).filter(
        F.col("mid").isNotNull() & (F.col("ts") <= F.lit(AS_OF_CUTOFF))
    )
    # Latest quote at or before the cutoff; prints tied at that ts resolve to the largest mid.
    latest = quotes.groupBy("trade_date", "symbol").agg(F.max_by("mid", F.struct("ts", "mid")).alias("mid"))
    return valuation.desk_pnl(trades, latest)


def desk_drawdown(spark, root):
    return valuation.desk_drawdown(src.executions(spark, root), src.eod_marks_once(spark, root))


def pnl_identity_check(spark, root):
    trades = src.executions_once(spark, root, ledger.CASH_COLUMNS + ["trade_id"])
    snap = valuation.pnl_snapshot(trades, ledger.daily_positions(trades), src.eod_marks_once(spark, root))
    history = ledger.position_history(trades, include_trade=True)
    closes = history.filter(
        F.col("is_buy") & (F.col("shares") == 0) & (F.col("q") > 0)
    ).groupBy("trade_date", "desk_id").agg(F.count(F.lit(1)).alias("exact_short_closes"))
    fees = trades.withColumn("desk_id", fo.desk_or_default()).groupBy("trade_date", "desk_id").agg(
        exact_sum(F.col("fee")).alias("fees")
    )
    out = snap.join(fees, ["trade_date", "desk_id"], "left").join(closes, ["trade_date", "desk_id"], "left")
    gap = F.col("realised_pnl") + F.col("unreal_pnl") - F.col("net_pnl") - F.col("fees")
    return out.select(
        "trade_date",
        "desk_id",
        "fees",
        (gap + F.lit(0.0)).alias("gap"),
        F.coalesce(F.col("exact_short_closes"), F.lit(0).cast("bigint")).alias("exact_short_closes"),
    )


def day_summary(spark, root):
    t = _settle_tables(spark, root)
    return settle.day_summary(t["orders"], t["trades"], t["pnl"])


def carried_books(spark, root):
    return books.carried_books(src.executions(spark, root), src.eod_marks_once(spark, root))


def tax_lots(spark, root):
    return lots.tax_lots(src.executions_once(spark, root, ["desk_id", "symbol", "side", "qty_exec", "px_exec"]))


def value_at_risk(spark, root):
    return books.value_at_risk(src.executions(spark, root), src.eod_marks_once(spark, root))


def desk_drawdown_as_of(spark, root):
    return books.desk_drawdown_as_of(src.executions_once(spark, root), src.quote_ticks(spark, root))


def cost_scenarios(spark, root):
    """The usual costs beside slippage that always hurts and a fee that falls with size."""
    against = F.abs(F.coalesce("slippage", F.lit(0.0)))
    adverse = F.when(F.col("side") == "BUY", against).otherwise(-against)
    qty = F.col("qty_exec")
    tiered = F.greatest(0.0025 * F.least(qty, F.lit(1000)) + 0.001 * F.greatest(qty - 1000, F.lit(0)), F.lit(1.0))
    rules = {"base": (None, None), "adverse": (adverse, None), "tiered": (None, tiered)}
    # Every scenario reads the orders once.
    orders = _stored(src.orders_once(spark, root), "scenario-orders")
    return valuation.cost_scenarios(orders, _prices(spark, root), src.eod_marks_once(spark, root), rules)


# ---------------------------------------------------------------- activity


def desk_activity(spark, root):
    return activity.desk_activity(src.executions_once(spark, root, ["desk_id", "side", "qty_exec", "px_exec", "fee"]))


def symbol_turnover(spark, root):
    return activity.symbol_turnover(src.executions_once(spark, root, ["symbol", "qty_exec", "px_exec"]))


def client_commissions(spark, root):
    return activity.client_commissions(
        src.executions_once(spark, root, ["order_id", "qty_exec", "fee"]), src.order_flow(spark, root)
    )


def order_resends(spark, root):
    return activity.order_resends(src.order_flow(spark, root))


def order_time_check(spark, root):
    return activity.order_time_check(src.orders_once(spark, root, ["order_id", "ts_created"]))


def approx_distinct_clients(spark, root):
    return activity.approx_distinct_clients(src.order_flow(spark, root))


def order_size_quantiles(spark, root):
    return activity.order_size_quantiles(src.orders_once(spark, root, ["desk_id", "qty"]))


def execution_slippage(spark, root):
    return activity.execution_slippage(
        src.executions_once(spark, root, ["symbol", "side", "px_exec"]), _prices(spark, root)
    )


def reconcile_executions(spark, root):
    return activity.reconcile_executions(
        _engine_trades(spark, root), src.executions_once(spark, root, ["order_id", "qty_exec"])
    )


def implementation_shortfall(spark, root):
    fills_of_orders = src.executions_once(spark, root, ["order_id", "qty_exec", "px_exec", "fee"])
    return activity.implementation_shortfall(src.order_flow(spark, root), fills_of_orders, src.quote_ticks(spark, root), src.eod_marks_once(spark, root))


# ---------------------------------------------------------------- clients


# ---------------------------------------------------------------- market


def price_bars(spark, root):
    return market.price_bars(src.quote_ticks(spark, root))


def replay_orders(spark, root):
    return fills.replay_orders(src.orders_once(spark, root), price_bars(spark, root))


def compound_returns(spark, root):
    return market.compound_returns(src.quote_ticks(spark, root))


def quotes_wide(spark, root):
    return market.quotes_wide(src.quote_ticks(spark, root))


def quotes_long(spark, root):
    return market.quotes_long(market.quotes_wide(src.quote_ticks(spark, root)))


def session_grid(spark, root):
    return market.session_grid(src.quote_ticks(spark, root))


def missing_bars(spark, root):
    return market.missing_bars(src.quote_ticks(spark, root))


def realised_volatility(spark, root):
    return market.realised_volatility(src.quote_ticks(spark, root))


def quote_quality(spark, root):
    return market.quote_quality(src.quote_ticks(spark, root))


# ---------------------------------------------------------------- blotter


def session_timestamps(spark, root):
    return blotter.session_timestamps(src.blotter_lines(spark, root)).select(
        "ticket_id", "trade_date", "ts", "status"
    )


def limit_from_offset(spark, root):
    return blotter.limit_from_offset(src.blotter_lines(spark, root)).select(
        "ticket_id", "order_type", "side", "ref_px", "limit_px"
    )


def blotter_orders(spark, root):
    return blotter.blotter_orders(src.blotter_lines(spark, root), seed=SEED)


# ---------------------------------------------------------------- publishing


def settle_days(spark, root):
    out = fresh_folder(spark, "settle_days")
    return settle.settle_days(
        spark, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED
    )


def settle_trade_date(spark, root, date_text: str = "2026-03-16"):
    out = fresh_folder(spark, "settle_trade_date")
    return settle.settle_trade_date(
        spark, date_text, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED
    )


def resume_settle_days(spark, root):
    out = fresh_folder(spark, "resume_settle_days")
    return settle.resume_settle_days(
        spark, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED
    )


def publish_days(spark, root):
    out = fresh_folder(spark, "publish_days")
    return sinks.publish_days(spark, _settle_tables(spark, root), out, seed=SEED)


def day_manifest(spark, root):
    out = fresh_folder(spark, "day_manifest")
    sinks.publish_days(spark, _settle_tables(spark, root), out, seed=SEED)
    return spark.read.schema(schemas.MANIFEST).json(f"{out}/{sinks.MANIFEST}").select(
        *schemas.MANIFEST.fieldNames()
    )


def read_days(spark, root, table: str = "trades"):
    out = fresh_folder(spark, "read_days")
    summary = settle.settle_days(
        spark, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED
    )
    bounds = summary.agg(F.min("trade_date").alias("lo"), F.max("trade_date").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], schemas.DAY_TABLES[table])
    return published.read_days(spark, out, table, bounds["lo"], bounds["hi"])


def write_jsonl(spark, root):
    out = fresh_folder(spark, "write_jsonl")
    sinks.write_jsonl(_engine_trades(spark, root), out)
    return sinks.read_jsonl_lines(spark, out)


def write_csv(spark, root):
    out = fresh_folder(spark, "write_csv")
    sinks.write_csv(_exec_positions(spark, root), out)
    return sinks.read_csv_rows(spark, out, schemas.POSITIONS)


def export_day_folders(spark, root):
    out = fresh_folder(spark, "export_day_folders")
    return sinks.export_day_folders(spark, _settle_tables(spark, root, copies=True), out, seed=SEED, copies=True)


def table_digest(spark, root):
    out = fresh_folder(spark, "table_digest")
    settle.settle_days(spark, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED)
    return digest.table_digest(spark, out)


def compare_runs(spark, root):
    a = fresh_folder(spark, "compare_runs_a")
    b = fresh_folder(spark, "compare_runs_b")
    for out in (a, b):
        settle.settle_days(spark, src.order_flow(spark, root), src.quote_ticks(spark, root), out, seed=SEED)
    return digest.compare_runs(spark, a, b)


# ---------------------------------------------------------------- streaming


def _stream_folders(spark, label):
    base = fresh_folder(spark, label)
    return f"{base}/out", f"{base}/checkpoint", base


def stream_fills(spark, root):
    out, ck, _ = _stream_folders(spark, "stream_fills")
    orders = streams.read_stream(spark, f"{root}/order_flow.parquet", schemas.ORDER_FLOW)
    return streams.run_stream_fills(spark, orders, _prices(spark, root), out, ck, seed=SEED)


def stream_order_status(spark, root):
    out, ck, _ = _stream_folders(spark, "stream_order_status")
    orders = streams.read_stream(spark, f"{root}/order_flow.parquet", schemas.ORDER_FLOW)
    return streams.run_stream_order_status(spark, orders, _prices(spark, root), out, ck)


def stream_order_progress(spark, root):
    out, ck, _ = _stream_folders(spark, "stream_order_progress")
    orders = streams.read_stream(spark, f"{root}/order_flow.parquet", schemas.ORDER_FLOW)
    execs = streams.read_stream(spark, f"{root}/executions.parquet", schemas.EXECUTIONS)
    return streams.run_stream_order_progress(spark, orders, execs, out, ck)


def stream_positions(spark, root):
    out, ck, _ = _stream_folders(spark, "stream_positions")
    execs = streams.read_stream(spark, f"{root}/executions.parquet", schemas.EXECUTIONS)
    return streams.run_stream_positions(spark, execs, out, ck)


def stream_pnl(spark, root):
    out, ck, _ = _stream_folders(spark, "stream_pnl")
    execs = streams.read_stream(spark, f"{root}/executions.parquet", schemas.EXECUTIONS)
    return streams.run_stream_pnl(spark, execs, src.eod_marks_once(spark, root), out, ck)
