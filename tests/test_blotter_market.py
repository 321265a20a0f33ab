"""Blotter tickets, quote operators and distributed ranking on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import blotter, market
from postrade.operators.ranking import rank_within

D = dt.date(2026, 3, 5)


def _tickets(spark, rows):
    full = [
        (f"BLT00-{i:07d}", text, off, "c1", "US_AGENCY", "AAPL", side, typ, 100, ref, lim, None)
        for i, (text, off, side, typ, ref, lim) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.BLOTTER_LINES)


@pytest.mark.parametrize(
    "text, offset, status, date",
    [
        ("2026-03-05", 0, "OK", D),
        ("2026-3-5", 389, "OK", D),
        ("2026-02-30", 10, "BAD_DATE", None),
        ("03/05/2026", 10, "BAD_DATE", None),
        (" 2026-03-05", 10, "BAD_DATE", None),
        ("", 10, "BAD_DATE", None),
        (None, 10, "BAD_DATE", None),
        ("2026-03-05", 390, "BAD_OFFSET", D),
        ("2026-03-05", -1, "BAD_OFFSET", D),
        ("2026-03-05", None, "BAD_OFFSET", D),
    ],
)
def test_session_timestamps(spark, text, offset, status, date):
    row = blotter.session_timestamps(_tickets(spark, [(text, offset, "BUY", "LMT", None, None)])).collect()[0]
    assert (row["status"], row["trade_date"]) == (status, date)
    if status == "OK":
        assert row["ts"] == dt.datetime(2026, 3, 5, 9, 30) + dt.timedelta(minutes=offset)
    else:
        assert row["ts"] is None


def test_limit_from_offset(spark):
    rows = [
        ("2026-03-05", 1, "BUY", "LMT", 50.0, -0.002),
        ("2026-03-05", 1, "Sell", "lmt", None, 0.001),
        ("2026-03-05", 1, None, "MKT", 50.0, 0.001),
        ("2026-03-05", 1, "BUY", None, 50.0, 0.001),
        ("2026-03-05", 1, "BUY", "LMT", 50.0, None),
    ]
    got = blotter.limit_from_offset(_tickets(spark, rows)).orderBy("ticket_id").collect()
    assert got[0]["limit_px"] == pytest.approx(50.0 * 1.002)
    assert (got[1]["side"], got[1]["order_type"], got[1]["ref_px"]) == ("SELL", "LMT", 100.0)
    assert got[1]["limit_px"] == pytest.approx(99.9)
    assert got[2]["limit_px"] is None and got[2]["side"] == "BUY"
    assert got[3]["order_type"] == "MKT" and got[3]["limit_px"] is None
    assert got[4]["limit_px"] is None


def test_blotter_orders_number_within_date(spark):
    rows = [("2026-03-05", 30, "BUY", "LMT", 10.0, 0.01), ("2026-03-05", 10, "BUY", "MKT", None, None),
            ("2026-3-5", 10, "SELL", "MKT", None, None), ("2026-03-06", 0, "BUY", "MKT", None, None),
            ("bad", 0, "BUY", "MKT", None, None)]
    got = blotter.blotter_orders(_tickets(spark, rows), seed=1).orderBy("trade_date", "seq").collect()
    assert [(r["ticket_id"][-1], r["seq"]) for r in got] == [("1", 1), ("2", 2), ("0", 3), ("3", 1)]
    assert len({r["order_id"] for r in got}) == 4 and all(len(r["order_id"]) == 36 for r in got)


def test_rank_within_equals_a_row_number(spark):
    df = spark.range(0, 5000, 1, 7).select(
        (F.col("id") % 3).alias("g"), (F.col("id") * 7 % 40).alias("t"), (F.col("id") * 11 % 5000).alias("k")
    )
    ranked = rank_within(df, ["g"], "t", "k").collect()
    assert len(ranked) == 5000
    for g in range(3):
        rows = sorted((r["t"], r["k"], r["rank"]) for r in ranked if r["g"] == g)
        assert [rank for _, _, rank in rows] == list(range(1, len(rows) + 1))


def _quotes(spark, rows):
    return spark.createDataFrame(
        [("S1", D, dt.datetime(2026, 3, 5, 9, 30) + dt.timedelta(minutes=m), mid, lr) for m, mid, lr in rows],
        schemas.QUOTE_TICKS,
    )


def test_compound_returns_and_volatility(spark):
    q = _quotes(spark, [(0, 100.0, 0.5), (1, 101.0, 0.01), (1, 101.0, 0.01), (2, 99.0, None), (3, 98.0, -0.02)])
    prices = [r["price"] for r in market.compound_returns(q).orderBy("ts").collect()]
    assert prices == pytest.approx([100.0, 100.0 * math.exp(0.01), 100.0 * math.exp(0.01), 100.0 * math.exp(-0.01)])
    vol = market.realised_volatility(q).collect()[0]
    assert vol["n"] == 2
    sd = (((0.01 + 0.005) ** 2 + (-0.02 + 0.005) ** 2) / 1) ** 0.5
    assert vol["vol"] == pytest.approx(sd * math.sqrt(252 * 390))


def test_missing_bars_and_quality(spark):
    q = _quotes(spark, [(0, 1.0, None), (1, None, None), (2, float("nan"), None), (2, 2.0, None), (-10, 1.0, None)])
    bars = market.missing_bars(q).collect()[0]
    assert (bars["bars_quoted"], bars["bars_missing"]) == (2, 388)
    assert bars["first_missing"] == dt.datetime(2026, 3, 5, 9, 31)
    qq = market.quote_quality(q).collect()[0]
    assert (qq["rows"], qq["conflicting_ts"], qq["null_mids"], qq["nan_mids"], qq["outside_session"]) == (5, 1, 1, 1, 1)


def test_wide_long_round_trip(spark):
    rows = [("BDC7", 0, 1.0), ("BDC7", 0, 3.0), ("BFR3", 0, float("nan")), ("BGN2", 1, None), ("XXXX", 2, 5.0)]
    q = spark.createDataFrame(
        [(s, D, dt.datetime(2026, 3, 5, 9, 30) + dt.timedelta(minutes=m), mid, None) for s, m, mid in rows],
        schemas.QUOTE_TICKS,
    )
    wide = market.quotes_wide(q).orderBy("ts").collect()
    assert len(wide) == 2 and wide[0]["BDC7"] == 3.0 and math.isnan(wide[0]["BFR3"]) and wide[1]["BGN2"] is None
    back = market.quotes_long(market.quotes_wide(q))
    assert back.count() == 2
    again = market.quotes_wide(back.withColumn("log_return", F.lit(None).cast("double"))).orderBy("ts").collect()
    assert len(again) == 1 and again[0]["BDC7"] == 3.0
