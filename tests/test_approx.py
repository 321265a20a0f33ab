"""The approximate jobs hold their error bounds against exact brute-force answers."""

import duckdb
import pytest
from pyspark.sql import functions as F

from postrade.operators import activity
from postrade.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _exact_distinct_clients(folder: str) -> dict:
    rows = duckdb.sql(
        f"""SELECT trade_date, symbol, count(DISTINCT client_id) AS n
            FROM read_parquet('{folder}/order_flow.parquet') GROUP BY ALL"""
    ).fetchall()
    return {(d, s): n for d, s, n in rows}


def test_approx_distinct_clients_within_bounds(spark, folder):
    got = {(r["trade_date"], r["symbol"]): r["approx_clients"] for r in q.approx_distinct_clients(spark, folder).collect()}
    exact = _exact_distinct_clients(folder)
    assert set(got) == set(exact)
    errors = []
    for key, n in exact.items():
        if n == 0:
            assert got[key] == 0, key
            continue
        errors.append(abs(got[key] - n) / n)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_clients_ignores_repeated_rows(spark, data_dir):
    orders = spark.read.parquet(f"{data_dir}/sf0.001/order_flow.parquet")
    once = activity.approx_distinct_clients(orders).collect()
    twice = activity.approx_distinct_clients(orders.unionByName(orders)).collect()
    assert sorted(once) == sorted(twice)


def test_approx_distinct_clients_counts_null_symbol_and_no_clients(spark):
    # Made-up orders: one symbol seen only with null clients, one null symbol.
    rows = [
        ("2026-03-02", "AAA", None),
        ("2026-03-02", "AAA", None),
        ("2026-03-02", None, "c1"),
        ("2026-03-02", None, "c2"),
        ("2026-03-02", "BBB", "c1"),
    ]
    df = spark.createDataFrame(rows, "d string, symbol string, client_id string").select(
        F.to_date("d").alias("trade_date"), "symbol", "client_id"
    )
    got = {r["symbol"]: r["approx_clients"] for r in activity.approx_distinct_clients(df).collect()}
    assert got == {"AAA": 0, None: 2, "BBB": 1}


def _sizes_by_desk(folder: str) -> dict:
    rows = duckdb.sql(
        f"""SELECT coalesce(desk_id, 'US_AGENCY') AS desk_id, list(qty) AS sizes
            FROM (SELECT DISTINCT trade_date, seq, desk_id, qty FROM read_parquet('{folder}/order_flow.parquet'))
            WHERE qty IS NOT NULL AND qty > 0 GROUP BY ALL"""
    ).fetchall()
    return {d: sorted(s) for d, s in rows}


def test_order_size_quantiles_within_rank_bounds(spark, folder):
    sizes = _sizes_by_desk(folder)
    got = q.order_size_quantiles(spark, folder).collect()
    assert {r["desk_id"] for r in got} == set(sizes)
    for r in got:
        s = sizes[r["desk_id"]]
        n = len(s)
        assert r["n"] == n
        for f, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            assert v in set(s), (r["desk_id"], col, v)
            below = sum(x < v for x in s) / n
            at_or_below = sum(x <= v for x in s) / n
            assert below <= f + 0.01, (r["desk_id"], col, below)
            assert at_or_below >= f - 0.01, (r["desk_id"], col, at_or_below)
