"""Writing a job's intermediate tables to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from postrade.session import fresh_folder


# Makes Spark delete a job's shuffle files when the job ends, not at some later garbage
# collection of the driver. Results that are stored don't need them any more.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written to the shared checkpoint folder and read back.

    Later stages then start from files that outlive any executor instead of
    computing everything before them again.
    """
    spark = frame.sparkSession
    path, before = fresh_folder(spark, label), spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.schema(frame.schema).parquet(path)
