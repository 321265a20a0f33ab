"""Structured Streaming versions of the fill step, the order-status counts, the
position ledger and the desk P&L snapshot, and the progress of orders as they execute.

Orders and executions are read as file streams with their declared schemas; quotes
and marks are static. Each micro-batch first enters a log of what arrived, by booking
date. Fills, status counts and P&L then follow from the log: new rows are those whose
(trade_date, seq) no earlier batch has, and dates that a batch touched are worked out anew
by the batch operators, however many batches came before. Positions are kept in Spark's
state store while their day is open and need the log only for trades that come late. So
late and resent rows need no time limit, and results don't depend on batch boundaries or
the order of arrival.

Progress lives in each query's checkpoint; a batch that is delivered again after a
restart replaces its own part of the log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postrade import schemas
from postrade.functions import orders as fo
from postrade.operators import fills, ledger, valuation
from postrade.operators.activity import order_status_counts
from postrade.operators.joins import release_lookups
from postrade.sources import fs

KEY = ["trade_date", "seq"]


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over ``path`` (a folder of Parquet files, or one Parquet file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    source = path
    if not fs.is_dir(spark, path):
        # A file stream watches a folder; a one-character glob selects just this file.
        source = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(source)


def _start(rows: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool):
    writer = rows.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        # The static lookups served every micro-batch; the stream is over.
        release_lookups()
    exc = query.exception()
    if exc is not None:
        raise exc


def _replace_parts(rows: DataFrame, path: str) -> None:
    """Write rows by date and batch in place of what the same date and batch held."""
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date", "batch_id")
        .parquet(path)
    )


def _read_dates(spark: SparkSession, path: str, dates: list, schema: T.StructType) -> DataFrame:
    folders = [f"{path}/trade_date={d.isoformat()}" for d in dates]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


class ArrivalLog:
    """Rows as they arrived: one for each (trade_date, seq) of a batch, with ``arrivals``,
    the number of its copies there. Stored by date, then by batch, so that a date's rows are
    found without looking through the folders of others."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path
        self.schema = T.StructType([*schema.fields, T.StructField("arrivals", T.LongType()), T.StructField("batch_id", T.LongType())])

    def add(self, batch: DataFrame, batch_id: int) -> list:
        """Store a batch and return its dates. A batch delivered again replaces itself."""
        rest = [c for c in batch.columns if c not in KEY]
        rows = batch.groupBy(*KEY).agg(F.first(F.struct(*rest)).alias("row"), F.count(F.lit(1)).alias("arrivals"))
        rows = rows.select(*KEY, "row.*", "arrivals").repartition("trade_date", F.pmod("seq", F.lit(8)))
        _replace_parts(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), self.path)
        return [r.trade_date for r in batch.select("trade_date").distinct().collect()]

    def rows(self, spark: SparkSession, dates: list) -> DataFrame:
        """All arrivals of some dates, read from these dates' files."""
        return _read_dates(spark, self.path, dates, self.schema)

    def new_rows(self, spark: SparkSession, dates: list, batch_id: int) -> DataFrame:
        """Rows of a batch that no earlier batch had."""
        rows = self.rows(spark, dates)
        earlier = rows.where(F.col("batch_id") < batch_id).select(*KEY)
        return rows.where(F.col("batch_id") == batch_id).join(earlier, KEY, "left_anti")


def _replace_dates(result: DataFrame, output: str) -> None:
    """Put new rows in place of those that ``output`` holds for the same dates."""
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .parquet(output)
    )


def _refreshed(
    rows: DataFrame, schema: T.StructType, log: str, output: str, checkpoint: str, work_out: Callable[[DataFrame], DataFrame], available_now: bool
):
    """After each batch, ``output`` holds ``work_out`` of all arrivals of every date."""
    arrivals = ArrivalLog(log, schema)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        dates = arrivals.add(batch, batch_id)
        if dates:
            _replace_dates(work_out(arrivals.rows(batch.sparkSession, dates)), output)

    return _start(rows, refresh, checkpoint, available_now)


# ---------------------------------------------------------------- fills


def stream_fills(
    orders: DataFrame, prices: DataFrame, output: str, checkpoint: str, seed: int = 0, available_now: bool = True
):
    """Fill streamed orders against static opening prices; append trades to ``output``.

    An order that came before, however long ago, is not filled again. Returns the
    started query.
    """
    log = ArrivalLog(f"{output}-arrived", schemas.ORDER_FLOW)

    def fill(batch: DataFrame, batch_id: int) -> None:
        dates = log.add(batch, batch_id)
        new = log.new_rows(batch.sparkSession, dates, batch_id).select(*schemas.ORDER_FLOW.fieldNames())
        fills.fill_orders(new, prices, seed=seed).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    return _start(orders, fill, checkpoint, available_now)


def run_stream_fills(spark: SparkSession, orders: DataFrame, prices: DataFrame, output: str, checkpoint: str, seed: int = 0) -> DataFrame:
    _run(stream_fills(orders, prices, output, checkpoint, seed))
    return spark.read.schema(schemas.TRADES).parquet(output).select(*schemas.TRADES.fieldNames())


# ---------------------------------------------------------------- status counts


def stream_order_status(orders: DataFrame, prices: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Order counts per date, desk and fill status in ``output``, kept up to date."""

    def counts(arrived: DataFrame) -> DataFrame:
        return order_status_counts(fills.label_orders(arrived.dropDuplicates(KEY), prices))

    return _refreshed(orders, schemas.ORDER_FLOW, f"{output}-arrived", output, checkpoint, counts, available_now)


def run_stream_order_status(spark: SparkSession, orders: DataFrame, prices: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _run(stream_order_status(orders, prices, output, checkpoint))
    return spark.read.parquet(output).select("trade_date", "desk_id", "status", "orders")


# ---------------------------------------------------------------- order progress

# Orders are dealt over this many partitions of the progress table by their id.
PROGRESS_BUCKETS = 32
PROGRESS = "order_id string, ordered long, fills long, executed long, last_exec timestamp_ntz, state string"


def order_progress(orders: DataFrame, executions: DataFrame) -> DataFrame:
    """One row per order id seen in either table: what was ordered and what is executed.

    Works on streams as on stored tables. Rows sharing trade_date and seq are copies. The
    latest row of an order tells its quantity.
    """
    placed = orders.select(*KEY, "order_id", F.lit(True).alias("placed"), fo.norm_qty().alias("qty"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    done = executions.select(*KEY, "order_id", F.lit(False).alias("placed"), F.col("qty_exec").alias("qty"), F.col("ts_exec").alias("ts"))
    rows = placed.unionByName(done).where("order_id IS NOT NULL").dropDuplicates(["placed", *KEY])
    sums = rows.groupBy("order_id").agg(
        F.max(F.when(F.col("placed"), F.struct(*KEY, "qty")))["qty"].alias("ordered"),
        F.count(F.when(~F.col("placed"), 1)).alias("fills"),
        F.sum(F.when(F.col("placed"), 0).otherwise(F.col("qty"))).cast("bigint").alias("executed"),
        F.max("ts").alias("last_exec"),
    )
    state = (
        F.when(F.col("ordered").isNull(), "NO_ORDER")
        .when(F.col("fills") == 0, "UNFILLED")
        .when(F.col("executed") < F.col("ordered"), "PARTIAL")
        .when(F.col("executed") == F.col("ordered"), "FILLED")
        .otherwise("OVERFILLED")
    )
    return sums.withColumn("state", state)


def stream_order_progress(orders: DataFrame, executions: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """``order_progress`` of two streams in ``output``, kept up to date.

    Spark's state store holds each order's sums and which rows have arrived, for as long as
    the stream runs, since an order and its executions may lie any time apart. A batch
    rewrites the partitions of ``output`` that hold its orders.
    """
    staged = f"{output}-staged"

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        bucket = F.pmod(F.hash("order_id"), F.lit(PROGRESS_BUCKETS))
        changed = changed.withColumn("bucket", bucket).persist()
        try:
            # At most PROGRESS_BUCKETS numbers. Also makes Spark keep the batch's state.
            touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
            if not touched:
                return
            # A batch that is delivered again may have left some partitions half replaced;
            # what they were to hold is still staged.
            ready = fs.exists(spark, f"{staged}/_SUCCESS") and not spark.read.parquet(staged).where(F.col("batch_id") == batch_id).isEmpty()
            if not ready:
                rows = changed
                if fs.exists(spark, output):
                    before = spark.read.parquet(output).where(F.col("bucket").isin(touched))
                    rows = before.join(changed, "order_id", "left_anti").unionByName(changed)
                rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(staged)
        finally:
            changed.unpersist()
        current = spark.read.parquet(staged).drop("batch_id").repartition("bucket")
        current.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(output)

    progress = order_progress(orders, executions).writeStream.outputMode("update").foreachBatch(upsert)
    progress = progress.option("checkpointLocation", checkpoint)
    return (progress.trigger(availableNow=True) if available_now else progress).start()


def run_stream_order_progress(spark: SparkSession, orders: DataFrame, executions: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _run(stream_order_progress(orders, executions, output, checkpoint))
    if not fs.exists(spark, output):
        return spark.createDataFrame([], PROGRESS)
    return spark.read.schema(PROGRESS).parquet(output).drop("bucket")


# ---------------------------------------------------------------- positions


def current_positions(arrived: DataFrame) -> DataFrame:
    """``daily_positions`` of all arrivals, with each key's highest seq and the number of
    copies that were not booked again."""
    key = ["trade_date", "desk_id", "symbol"]
    seen = arrived.withColumn("desk_id", fo.desk_or_default()).groupBy(*key).agg(
        F.max("seq").alias("last_seq"), (F.sum("arrivals") - F.count_distinct("seq")).alias("skipped")
    )
    positions = ledger.daily_positions(arrived.select(*schemas.EXECUTIONS.fieldNames()).dropDuplicates(KEY))
    seen = seen.select(*[F.col(c).alias(f"_{c}") for c in key], "last_seq", "skipped")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key]
    return positions.join(seen, same).drop(*[f"_{c}" for c in key])


STATE_FIELDS = {"shares": "long", "cost_basis": "double", "realised_pnl": "double", "last_seq": "long", "skipped": "long", "late": "boolean"}
# The positions of a day are kept in this many parts, each with the state of its positions.
POSITION_PARTS = 64
POSITION_STATE = ", ".join(f"{c} array<{t}>" for c, t in ({"desk_id": "string", "symbol": "string"} | STATE_FIELDS).items())
POSITIONS = T.StructType(
    [*schemas.POSITIONS.fields, T.StructField("last_seq", T.LongType()), T.StructField("skipped", T.LongType()), T.StructField("batch_id", T.LongType())]
)
# How far trades of a later date may run ahead before a day counts as over.
DAY_GRACE = "1 day"
# How long a key rests before its state is looked at again to see whether its day is over.
IDLE_MS = 60_000
_DAY_MS = 86_400_000
EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def _book_trades(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, idle_ms: int = IDLE_MS) -> Iterator[pd.DataFrame]:
    """Apply a batch's trades to the positions of one part of a day.

    Passes the trades on, and then one row with the new state of each position that they
    touch. Where a position's trades don't come after all its earlier ones, or its day is
    over, ``late`` tells that the state can't say what the position is; it stays so until
    the day is over.
    """
    day = (key[0] - dt.date(1970, 1, 1)).days * _DAY_MS
    over = state.getCurrentWatermarkMs() >= day + _DAY_MS
    if state.hasTimedOut:
        if over:
            state.remove()
        else:
            state.setTimeoutDuration(idle_ms)
        return
    held = {(desk, symbol): position for desk, symbol, *position in zip(*state.get)} if state.exists else {}
    trades = []
    for batch in batches:
        trades.append(batch[["booked_by", "symbol", "seq", "side", "qty_exec", "px_exec"]])
        yield batch[schemas.EXECUTIONS.fieldNames()].assign(**dict.fromkeys(STATE_FIELDS))
    ordered = pd.concat(trades).sort_values("seq")
    touched: dict[tuple, tuple] = {}
    for desk, symbol, seq, side, q, p in zip(*(ordered[c].tolist() for c in ordered.columns)):
        position = desk, symbol
        if position in touched:
            shares, basis, realised, last, skipped, late = touched[position]
        else:
            shares, basis, realised, last, skipped, late = held.get(position, (0, 0.0, 0.0, None, 0, over))
            late = late or (last is not None and seq <= last)
        if late:
            last = seq if last is None else last
        elif seq == last:
            skipped += 1
        else:
            last = seq
            shares, basis, realised = ledger.book_trade(shares, basis, realised, side == "BUY", q, p)
        touched[position] = shares, basis, realised, last, skipped, late
    if over and state.exists:
        state.remove()
    elif not over:
        held |= touched
        state.update(tuple(map(list, zip(*((*position, *now) for position, now in held.items())))))
        state.setTimeoutDuration(idle_ms)
    desks, symbols = zip(*touched)
    now = dict(zip(STATE_FIELDS, zip(*touched.values())))
    named = {"trade_date": key[0], "desk_id": desks, "symbol": symbols}
    yield pd.DataFrame(dict.fromkeys(schemas.EXECUTIONS.fieldNames()) | named | now)


def stream_positions(executions: DataFrame, output: str, checkpoint: str, available_now: bool = True, grace: str = DAY_GRACE, idle_ms: int = IDLE_MS):
    """One row per position key in ``output``, corrected by late trades at any time.

    Spark's state store holds the position of every key of an open day, so trades in order
    cost only themselves. Positions are booked many at a time, since each call into Python
    costs far more than a trade. A day's state goes once the day is over. Trades that come late, or
    copies of earlier ones, have their key worked out anew from the log of arrivals.
    ``grace`` is how far later dates may run ahead before a day is over.
    """
    log = ArrivalLog(f"{output}-arrived", schemas.EXECUTIONS)
    updates = f"{output}-updates"
    key = ledger.POS_KEY

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            dates = log.add(batch.where("late IS NULL").select(*schemas.EXECUTIONS.fieldNames()), batch_id)
            if not dates:
                return
            states = batch.where("late IS NOT NULL")
            late = states.where("late").select(*key)
            arrived = log.rows(spark, dates)
            # The log keeps desks as they came; the state's keys have the default desk.
            of_late_keys = arrived.withColumn("_desk", F.col("desk_id")).withColumn("desk_id", fo.desk_or_default()).join(late, key, "left_semi")
            corrected = current_positions(of_late_keys.withColumn("desk_id", F.col("_desk")).drop("_desk"))
            columns = [c for c in POSITIONS.fieldNames() if c != "batch_id"]
            now = states.where("NOT late").select(*columns).unionByName(corrected.select(*columns))
            now = now.repartition("trade_date").withColumn("batch_id", F.lit(batch_id).cast("long"))
            _replace_parts(now, updates)
            latest = _read_dates(spark, updates, dates, POSITIONS).groupBy(*key).agg(
                F.max_by(F.struct(*[c for c in columns if c not in key]), "batch_id").alias("row")
            )
            _replace_dates(latest.select(*key, "row.*").repartition("trade_date"), output)
        finally:
            batch.unpersist()

    dated = executions.withColumn("day", F.col("trade_date").cast("timestamp")).withWatermark("day", grace)
    booked = (
        dated.withColumn("booked_by", fo.desk_or_default())
        .withColumn("part", F.pmod(F.hash("booked_by", "symbol"), F.lit(POSITION_PARTS)))
        .groupBy("trade_date", "part")
        .applyInPandasWithState(
            lambda key, batches, state: _book_trades(key, batches, state, idle_ms),
            reduce(lambda fields, c: fields.add(c, STATE_FIELDS[c]), STATE_FIELDS, T.StructType([*schemas.EXECUTIONS.fields])),
            POSITION_STATE,
            "update",
            GroupStateTimeout.ProcessingTimeTimeout,
        )
    )
    writer = booked.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    # Timers would keep a run over what is there from ending: each asks for one more batch.
    conf = executions.sparkSession.conf
    before = conf.get(EMPTY_BATCHES)
    conf.set(EMPTY_BATCHES, "false")
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        conf.set(EMPTY_BATCHES, before)


def run_stream_positions(spark: SparkSession, executions: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _run(stream_positions(executions, output, checkpoint))
    return spark.read.parquet(output).select(
        "trade_date", "desk_id", "symbol", "shares", "cost_basis", "realised_pnl", "last_seq", "skipped"
    )


# ---------------------------------------------------------------- P&L


def stream_pnl(executions: DataFrame, marks: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Every desk's P&L of every date so far in ``output``, kept up to date."""

    def snapshot(arrived: DataFrame) -> DataFrame:
        return valuation.desk_pnl(arrived.select(*schemas.EXECUTIONS.fieldNames()).dropDuplicates(KEY), marks)

    return _refreshed(executions, schemas.EXECUTIONS, f"{output}-arrived", output, checkpoint, snapshot, available_now)


def run_stream_pnl(spark: SparkSession, executions: DataFrame, marks: DataFrame, output: str, checkpoint: str) -> DataFrame:
    _run(stream_pnl(executions, marks, output, checkpoint))
    return spark.read.parquet(output).select(*valuation.PNL_COLUMNS)
