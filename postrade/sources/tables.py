"""Readers for the raw input tables.

Each reader applies the declared schema, so Parquet column pruning and filter
pushdown reach the scan. The ``*_once`` readers drop resent copies. Rows sharing a
key are identical in these feeds, so one row per distinct row is one row per key;
a whole-row ``distinct`` runs as a hash aggregate with map-side combining, where a
key-only de-duplication would sort every partition to keep the first row. Passing
``columns`` de-duplicates only the key and those columns, so the scan reads no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postrade import schemas

ORDER_KEY = ["trade_date", "seq"]
MARK_KEY = ["trade_date", "symbol"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table from ``root/<name>.parquet`` with its declared schema."""
    schema = schemas.INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def order_flow(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "order_flow")


def _once(df: DataFrame, columns: list[str] | None) -> DataFrame:
    if columns is not None:
        df = df.select(*dict.fromkeys(ORDER_KEY + list(columns)))
    return df.distinct()


def orders_once(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Orders with resent rows (same trade_date and seq) counted once."""
    return _once(order_flow(spark, root), columns)


def executions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "executions")


def executions_once(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Executions with repeated rows (same trade_date and seq) counted once."""
    return _once(executions(spark, root), columns)


def quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_ticks")


def eod_marks_once(spark: SparkSession, root: str) -> DataFrame:
    """Closing marks, one row per trade_date and symbol."""
    return read_table(spark, root, "eod_marks").distinct()


def accounts_once(spark: SparkSession, root: str) -> DataFrame:
    """Accounts, one row per client_id."""
    return read_table(spark, root, "accounts").distinct()


def segment_params(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "segment_params")


def blotter_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blotter_lines")
