"""Streams over the feed split into files, with a stop and restart midway, end
equal to the batch jobs."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import fills, ledger, valuation
from postrade.operators.activity import order_status_counts
from postrade.sources import tables as src
from postrade.streaming import jobs
from tests.helpers import assert_same_rows


def _split(table_path: str, folder: str, parts: int) -> list[str]:
    """Copies of consecutive slices of a table, in file order, as separate files."""
    t = pq.read_table(table_path)
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        os.utime(p, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(p)
    return paths


def _stage(paths, staged: str, upto: int):
    os.makedirs(staged, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(staged, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _same(a, b):
    cols = list(a.columns)
    assert_same_rows(a.toPandas(), b.select(*cols).toPandas(), cols, rel=0.0)


@pytest.fixture(params=["odd"])
def feed(request, spark, data_dir, out_dir):
    root = f"{data_dir}/{request.param}"

    def make(table, parts=5):
        paths = _split(f"{root}/{table}.parquet", f"{out_dir}/{table}-parts", parts)
        return paths, f"{out_dir}/{table}-stream"

    return root, make


def test_stream_fills_equal_batch_across_restart(spark, feed, out_dir):
    root, make = feed
    paths, staged = make("order_flow")
    prices = fills.opening_prices(src.quote_ticks(spark, root))
    out, ck = f"{out_dir}/fills", f"{out_dir}/fills-ck"
    for upto in (2, len(paths)):
        _stage(paths, staged, upto)
        stream = jobs.read_stream(spark, staged, schemas.ORDER_FLOW, max_files_per_trigger=1)
        got = jobs.run_stream_fills(spark, stream, prices, out, ck, seed=9)
    want = fills.fill_orders(src.orders_once(spark, root), prices, seed=9)
    _same(got, want.select(*schemas.TRADES.fieldNames()))


def test_stream_order_status_equal_batch(spark, feed, out_dir):
    root, make = feed
    paths, staged = make("order_flow", parts=3)
    prices = fills.opening_prices(src.quote_ticks(spark, root))
    out, ck = f"{out_dir}/status", f"{out_dir}/status-ck"
    for upto in (1, len(paths)):
        _stage(paths, staged, upto)
        stream = jobs.read_stream(spark, staged, schemas.ORDER_FLOW, max_files_per_trigger=1)
        got = jobs.run_stream_order_status(spark, stream, prices, out, ck)
    want = order_status_counts(fills.label_orders(src.orders_once(spark, root), prices))
    _same(got, want.select("trade_date", "desk_id", "status", "orders"))


def test_order_progress_survives_a_batch_that_broke_off(spark, feed, out_dir):
    root, make = feed
    orders, staged_orders = make("order_flow", parts=3)
    done, staged_done = make("executions", parts=3)
    out, ck = f"{out_dir}/progress", f"{out_dir}/progress-ck"
    # Executions come first; the orders of all of them follow later.
    for upto_orders, upto_done in ((1, 3), (2, 3), (3, 3)):
        _stage(orders, staged_orders, upto_orders)
        _stage(done, staged_done, upto_done)
        streams = [jobs.read_stream(spark, p, schema, 1) for p, schema in ((staged_orders, schemas.ORDER_FLOW), (staged_done, schemas.EXECUTIONS))]
        got = jobs.run_stream_order_progress(spark, *streams, out, ck)
        if upto_orders == 2:
            # As if the last batch had stopped while it replaced partitions: it isn't
            # committed, and some of its partitions are gone.
            last = max(int(f) for f in os.listdir(f"{ck}/commits") if f.isdigit())
            for name in (f"{last}", f".{last}.crc"):
                os.remove(f"{ck}/commits/{name}")
            for bucket in sorted(f for f in os.listdir(out) if f.startswith("bucket="))[:5]:
                shutil.rmtree(f"{out}/{bucket}")
    want = jobs.order_progress(src.order_flow(spark, root), src.executions(spark, root))
    _same(got, want)
    assert {r.state for r in got.select("state").distinct().collect()} >= {"UNFILLED", "FILLED"}


def test_stream_positions_and_pnl_equal_batch(spark, feed, out_dir):
    # Executions arrive out of order and with copies here.
    root, make = feed
    paths, staged = make("executions", parts=3)
    marks = src.eod_marks_once(spark, root)
    for upto in (2, len(paths)):
        _stage(paths, staged, upto)
        stream = jobs.read_stream(spark, staged, schemas.EXECUTIONS, max_files_per_trigger=1)
        positions = jobs.run_stream_positions(spark, stream, f"{out_dir}/positions", f"{out_dir}/positions-ck")
        pnl = jobs.run_stream_pnl(spark, stream, marks, f"{out_dir}/pnl", f"{out_dir}/pnl-ck")
    trades = src.executions_once(spark, root)
    want = ledger.daily_positions(trades)
    _same(positions.select(*want.columns), want)
    assert positions.agg({"skipped": "sum"}).first()[0] == src.executions(spark, root).count() - trades.count()
    assert positions.agg({"last_seq": "max"}).first()[0] == trades.agg({"seq": "max"}).first()[0]
    _same(pnl, valuation.desk_pnl(trades, marks).select(*valuation.PNL_COLUMNS))


def test_orders_that_arrive_months_late_still_count(spark, data_dir, out_dir):
    """An order dated three months before all others, in its own batch after a restart."""
    root = f"{data_dir}/odd"
    prices = fills.opening_prices(src.quote_ticks(spark, root))
    orders = src.order_flow(spark, root)
    late = orders.where("trade_date = DATE'2026-03-02'")
    newer = orders.where("trade_date = DATE'2026-03-03'").withColumn("trade_date", F.lit("2026-06-01").cast("date"))
    for batch in (newer, late):
        batch.select(*schemas.ORDER_FLOW.fieldNames()).coalesce(1).write.mode("append").parquet(f"{out_dir}/orders")
        stream = jobs.read_stream(spark, f"{out_dir}/orders", schemas.ORDER_FLOW)
        trades = jobs.run_stream_fills(spark, stream, prices, f"{out_dir}/fills", f"{out_dir}/fills-ck")
        status = jobs.run_stream_order_status(spark, stream, prices, f"{out_dir}/status", f"{out_dir}/status-ck")
    everything = newer.unionByName(late).dropDuplicates(["trade_date", "seq"])
    _same(trades, fills.fill_orders(everything, prices).select(*schemas.TRADES.fieldNames()))
    _same(status, order_status_counts(fills.label_orders(everything, prices)))
    assert trades.where("trade_date = DATE'2026-03-02'").count() > 0


def test_state_goes_when_its_day_is_over_and_late_trades_still_count(spark, data_dir, out_dir):
    trades = src.executions_once(spark, f"{data_dir}/odd")
    days = [r.trade_date for r in trades.select("trade_date").distinct().orderBy("trade_date").collect()][:5]
    late = (F.col("trade_date") == days[0]) & (F.col("seq") % 7 == 0)
    batches = [trades.where(F.col("trade_date").isin(*d) & ~late) for d in (days[:1], days[1:4], days[4:])] + [trades.where(late)]
    open_days = []
    for batch in batches:
        batch.select(*schemas.EXECUTIONS.fieldNames()).coalesce(1).write.mode("append").parquet(f"{out_dir}/executions")
        stream = jobs.read_stream(spark, f"{out_dir}/executions", schemas.EXECUTIONS)
        query = jobs.stream_positions(stream, f"{out_dir}/positions", f"{out_dir}/ck", grace="0 days", idle_ms=1)
        query.awaitTermination()
        state = spark.read.format("statestore").load(f"{out_dir}/ck")
        open_days.append({r.trade_date for r in state.select("key.trade_date").distinct().collect()})
    assert open_days[0] == {days[0]} and days[0] not in open_days[2] and open_days[3] <= set(days[3:])
    want = ledger.daily_positions(trades.where(F.col("trade_date").isin(*days)))
    _same(spark.read.parquet(f"{out_dir}/positions").select(*want.columns), want)


def test_positions_are_booked_many_at_a_time(spark, out_dir, monkeypatch):
    """2,000 positions of one day take no more calls into Python than the day has parts."""
    calls = spark.sparkContext.accumulator(0)
    book = jobs._book_trades

    def counted(*args):
        calls.add(1)
        yield from book(*args)

    monkeypatch.setattr(jobs, "_book_trades", counted)
    ids = spark.range(0, 4000, 1, 2)
    values = {
        "trade_id": F.col("id").cast("string"),
        "trade_date": F.lit("2026-03-02").cast("date"),
        "seq": F.col("id"),
        "desk_id": F.when(F.col("id") % 2 == 0, "EU_CASH"),
        "symbol": F.concat(F.lit("S"), (F.col("id") % 2000).cast("string")),
        "side": F.when(F.col("id") < 2000, "BUY").otherwise("SELL"),
        "qty_exec": F.lit(3),
        "px_exec": F.col("id") / 7,
        "fee": F.lit(1.0),
    }
    trades = ids.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.EXECUTIONS])
    trades.write.parquet(f"{out_dir}/executions")
    stream = jobs.read_stream(spark, f"{out_dir}/executions", schemas.EXECUTIONS)
    got = jobs.run_stream_positions(spark, stream, f"{out_dir}/positions", f"{out_dir}/ck")
    want = ledger.daily_positions(trades)
    _same(got.select(*want.columns), want)
    assert 0 < calls.value <= jobs.POSITION_PARTS and got.count() == 2000
