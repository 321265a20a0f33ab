"""Reproducible UUID-shaped identifiers.

An id is the MD5 of ``seed:kind:key...`` cut into 8-4-4-4-12 hex groups. It depends
only on its inputs, so reruns, row order and partitioning never change it, and the
kind keeps ids of orders, trades and tickets apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_from_key(seed: int, kind: str, *keys: Column | str) -> Column:
    """UUID-shaped id for a record of ``kind`` identified by non-null ``keys``."""
    parts = [F.lit(str(seed)), F.lit(kind)] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    h = F.md5(F.concat_ws(":", *parts))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
