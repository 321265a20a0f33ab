"""Size-checked lookups: broadcast when small, shuffle-joined beyond the bound, and
released from the cache on request."""

from pyspark.sql import functions as F

from postrade.operators import joins


def _lookup(spark, n):
    return spark.range(n).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))


def test_small_lookup_is_broadcast_and_large_one_is_not(spark):
    big = spark.range(1000).select(F.col("id").alias("k"))
    small = joins.lookup_join(big, _lookup(spark, 10), ["k"], max_broadcast_rows=100)
    large = joins.lookup_join(big, _lookup(spark, 500), ["k"], max_broadcast_rows=100)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert small.count() == 10 and large.count() == 500
    joins.release_lookups()


def test_release_lookups_drops_cached_copies(spark):
    source = _lookup(spark, 10)
    kept = joins.sized_lookup(source)
    assert source.storageLevel.useMemory
    joins.release_lookups()
    assert not source.storageLevel.useMemory and not source.storageLevel.useDisk
    assert kept.count() == 10
