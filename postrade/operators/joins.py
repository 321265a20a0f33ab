"""Joins against lookup tables whose size grows with the data.

Price and mark tables hold one row per symbol and day, so they stay small next to
the order and trade tables but are not bounded. ``lookup_join`` counts the lookup
side first and broadcasts it only when that count is within ``max_broadcast_rows``;
beyond it the join is a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 40 bytes per price row, so the default stays well under 100 MB per executor.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Lookups persisted by ``sized_lookup`` and not yet released.
_persisted: list[DataFrame] = []


def sized_lookup(lookup: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint when its row count is proven small.

    The lookup is persisted before counting, so the count and the join read the
    same computed rows once; a lost executor recomputes its blocks from lineage.
    ``release_lookups`` drops the cached copies once the jobs using them are done.
    """
    if max_broadcast_rows <= 0:
        return lookup
    kept = lookup.persist(StorageLevel.MEMORY_AND_DISK)
    _persisted.append(kept)
    n = kept.count()
    if n <= max_broadcast_rows:
        return F.broadcast(kept)
    return kept


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: list[str],
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    return big.join(sized_lookup(lookup, max_broadcast_rows), on, how)


def release_lookups() -> None:
    """Unpersist every lookup ``sized_lookup`` cached so far.

    Call it after the actions that use them; a DataFrame still referring to a
    released lookup stays correct and recomputes it if run again.
    """
    while _persisted:
        _persisted.pop().unpersist()
