"""Fill rules on small orders built here, including odd rows."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import fills

DAY = dt.date(2025, 1, 2)
T0 = dt.datetime(2025, 1, 2, 9, 31)


def _orders(spark, rows):
    full = [
        (DAY, i, f"o{i}", "c1", "US_AGENCY", sym, side, typ, qty, lim, slip, T0)
        for i, (sym, side, typ, qty, lim, slip) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.ORDERS)


def _prices(spark, mid=100.0):
    return spark.createDataFrame([(DAY, "AAPL", mid)], "trade_date date, symbol string, mid double")


def _label(spark, rows, mid=100.0):
    out = fills.label_orders(_orders(spark, rows), _prices(spark, mid)).orderBy("seq").collect()
    return [(r["status"], r["px_fill"]) for r in out]


def test_reference_batch_three_of_five_fill(spark):
    rows = [
        ("AAPL", "BUY", "MKT", 100, None, 0.0),
        ("AAPL", "BUY", "LMT", 50, 101.0, None),
        ("AAPL", "BUY", "LMT", 50, 99.0, None),
        ("AAPL", "SELL", "LMT", 75, 99.0, None),
        ("AAPL", "SELL", "LMT", 75, 101.0, None),
    ]
    trades = fills.fill_orders(_orders(spark, rows), _prices(spark)).orderBy("seq").collect()
    assert [t["order_id"] for t in trades] == ["o0", "o1", "o3"]
    assert trades[0]["fee"] == 1.0 and abs(trades[0]["px_exec"] - 100.0) <= 0.5
    assert trades[1]["px_exec"] == 100.0 and trades[2]["px_exec"] == 100.0
    assert len({t["trade_id"] for t in trades}) == 3


@pytest.mark.parametrize(
    "row, status, px, fee",
    [
        (("AAPL", "BUY", "LMT", 400, 100.0, 0.001), "FILLED_LIMIT", 100.0, 1.0),
        (("AAPL", "SELL", "LMT", 400, 100.0, 0.001), "FILLED_LIMIT", 100.0, 1.0),
        (("AAPL", "sell", "lmt", 1000, None, 0.001), "FILLED_MARKET", 100.1, 2.5),
        (("AAPL", None, None, None, None, 0.001), "FILLED_MARKET", 100.1, 1.0),
        (("AAPL", "HOLD", "MKT", 10, None, 0.001), "FILLED_MARKET", 100.1, 1.0),
        (("AAPL", "HOLD", "LMT", 10, 101.0, 0.001), "BAD_SIDE", None, None),
        (("AAPL", "BUY", "STP", 10, None, 0.001), "BAD_TYPE", None, None),
        (("AAPL", "BUY", "LMT", 10, float("nan"), 0.001), "NOT_MARKETABLE", None, None),
        (("MSFT", "BUY", "MKT", 10, None, 0.001), "NO_PRICE", None, None),
        (("AAPL", "Sell ", "LMT", 10, 99.0, 0.001), "BAD_SIDE", None, None),
        (("AAPL", "BUY", " LMT", 10, 101.0, 0.001), "BAD_TYPE", None, None),
    ],
)
def test_fill_edge_cases(spark, row, status, px, fee):
    labelled = fills.label_orders(_orders(spark, [row]), _prices(spark))
    got = labelled.collect()[0]
    assert got["status"] == status
    if px is None:
        assert got["px_fill"] is None
    else:
        assert got["px_fill"] == pytest.approx(px, rel=1e-12)
        trade = fills.to_trades(labelled).collect()[0]
        assert trade["fee"] == pytest.approx(fee)


def test_nan_mid_never_fills_a_limit(spark):
    assert _label(spark, [("AAPL", "BUY", "LMT", 10, 101.0, None)], mid=float("nan"))[0][0] == "NOT_MARKETABLE"


def test_opening_price_is_first_non_null_quote(spark):
    quotes = spark.createDataFrame(
        [
            ("AAPL", DAY, dt.datetime(2025, 1, 2, 9, 0), None, None),
            ("AAPL", DAY, dt.datetime(2025, 1, 2, 9, 10), 101.0, None),
            ("AAPL", DAY, dt.datetime(2025, 1, 2, 9, 10), 100.5, None),
            ("AAPL", DAY, dt.datetime(2025, 1, 2, 9, 30), 99.0, None),
            ("aapl", DAY, dt.datetime(2025, 1, 2, 9, 30), 5.0, None),
        ],
        schemas.QUOTE_TICKS,
    )
    rows = {r["symbol"]: r for r in fills.opening_prices(quotes).collect()}
    assert rows["AAPL"]["mid"] == 100.5
    assert rows["AAPL"]["opened_at"] == dt.datetime(2025, 1, 2, 9, 10)
    assert rows["aapl"]["mid"] == 5.0


def test_fills_do_not_depend_on_partitioning(spark, data_dir):
    from postrade.sources import tables as src

    root = f"{data_dir}/sf0.01"
    orders = src.orders_once(spark, root)
    prices = fills.opening_prices(src.quote_ticks(spark, root))
    a = fills.fill_orders(orders, prices).collect()
    b = fills.fill_orders(orders.repartition(13, F.rand(3)), prices.repartition(5)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_replay_looks_at_few_bars(spark):
    """Limits around the price of a zigzag day fill as a plain search says, and a day of 390
    bars takes little longer than a day with one."""
    day, opening = dt.date(2026, 3, 2), dt.datetime(2026, 3, 2, 9, 30)
    mids = [100 + (i * 37 % 101) / 10 - i / 60 for i in range(390)]
    bars = spark.createDataFrame([(day, "A", opening + dt.timedelta(minutes=i), m) for i, m in enumerate(mids)], "trade_date date, symbol string, ts timestamp_ntz, mid double")
    made = {
        "order_id": F.lit("o"), "trade_date": F.lit(day), "seq": F.col("id"), "symbol": F.lit("A"), "qty": F.lit(1), "order_type": F.lit("LMT"),
        "side": F.when(F.col("id") % 2 == 0, "BUY").otherwise("SELL"), "limit_px": 92 + F.col("id") * 7 % 200 / 10,
        "ts_created": F.lit(opening).cast("timestamp_ntz") + F.make_dt_interval(mins=(F.col("id") * 13 % 390).cast("int"), secs=F.lit(5)),
    }
    orders = spark.range(100_000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ORDER_FLOW])
    for r in fills.replay_orders(orders.where("seq < 800"), bars).collect():
        limit, seen = 92 + r.seq * 7 % 200 / 10, range(r.seq * 13 % 390, 390)
        hit = next((i for i in seen if (mids[i] <= limit if r.seq % 2 == 0 else mids[i] >= limit)), None)
        assert (r.status, r.px_exec) == (("EXPIRED", None) if hit is None else ("FILLED", mids[hit]))

    def seconds(path):
        replayed = fills.replay_orders(orders, path)
        started = time.perf_counter()
        replayed.write.format("noop").mode("overwrite").save()
        return time.perf_counter() - started

    whole, one = (min(seconds(path) for _ in range(3)) for path in (bars, bars.where("minute(ts) = 59 AND hour(ts) = 15")))
    assert whole < 1 + 6 * one
