"""Books that run on overnight, price bars, and rules for costs, by hand and by their laws."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import books, fills, ledger, market

DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4, 5)]


def _trades(spark, rows):
    frame = spark.createDataFrame(rows, "trade_date date, seq long, desk_id string, symbol string, side string, qty_exec long, px_exec double, fee double")
    return frame.withColumns({"trade_id": F.col("seq").cast("string")})


def _made_up_trades():
    r = random.Random(1)
    return [(DAYS[r.choice([0, 1, 3])], seq, r.choice(["D1", "D2", None]), r.choice("AB"), r.choice(["BUY", "SELL"]), r.randint(1, 9) * 10, r.randint(90, 110) / 1, 1.0) for seq in range(300)]


def test_carried_books_equal_a_plain_loop(spark):
    rows = _made_up_trades()
    marks = [(DAYS[0], "A", 101.0), (DAYS[2], "A", 99.0), (DAYS[3], "A", float("nan"))]
    marked = spark.createDataFrame(marks, schemas.EOD_MARKS)
    trades = _trades(spark, rows + rows[:20])
    dates = sorted({r[0] for r in rows})
    # Positions of more than 25 trades a day are folded in pieces and give the same.
    for chunk_rows in (200_000, 25):
        found = {(r.trade_date, r.desk_id): r for r in books.carried_books(trades, marked, chunk_rows).collect()}
        held, cash, before = {}, {}, {}
        for day in dates:
            for _, _, desk, symbol, side, q, p, fee in sorted(r for r in rows if r[0] == day):
                desk = desk or "US_AGENCY"
                held[desk, symbol] = ledger.book_trade(*held.get((desk, symbol), (0, 0.0, 0.0)), side == "BUY", q, p)
                cash[desk] = cash.get(desk, 0.0) + (-p * q if side == "BUY" else p * q) - fee
            mark = next((m for d, s, m in reversed(marks) if s == "A" and d <= day and not math.isnan(m)), None)
            for desk in cash:
                open_ = {s: v for (d, s), v in held.items() if d == desk and v[0]}
                worth = sum(v[0] * (mark if s == "A" and mark else v[1]) for s, v in open_.items())
                r = found.pop((day, desk))
                assert r.open_positions == len(open_) and math.isclose(r.net_pnl, cash[desk] + worth, abs_tol=1e-6)
                assert math.isclose(r.day_pnl, r.net_pnl - before.get(desk, 0.0), abs_tol=1e-6)
                before[desk] = r.net_pnl
        assert not found


def test_every_symbol_day_has_all_bars(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-02 {text}")
    quotes = [("A", "09:00:00", 1.0), ("A", "09:31:30", 2.0), ("A", "09:31:30", 3.0), ("A", "15:59:30", 9.0), ("B", "16:10:00", 5.0), ("B", "16:11:00", 6.0), ("C", "10:00:00", None), ("D", "10:00:20", 7.0), ("D", "10:00:40", 8.0)]
    frame = spark.createDataFrame([(s, DAYS[0], at(t), m, None) for s, t, m in quotes + quotes[:3]], schemas.QUOTE_TICKS)
    bars = {}
    for r in market.price_bars(frame).orderBy("ts").collect():
        bars.setdefault(r.symbol, []).append(r.mid)
    assert bars == {"A": [1.0] * 2 + [3.0] * 388, "B": [5.0] * 390, "D": [7.0] * 31 + [8.0] * 359}
    assert market.price_bars(frame.limit(0)).collect() == []


def test_costs_follow_any_expression_or_user_function(spark):
    orders = spark.createDataFrame([("o", DAYS[0], i, "c", "D", "A", "BUY", "MKT", q, None, 0.5, None) for i, q in enumerate((100, 3000))], schemas.ORDER_FLOW)
    prices = spark.createDataFrame([(DAYS[0], "A", 10.0)], schemas.EOD_MARKS)
    tiered = F.udf(lambda q: 1.0 if q < 1000 else q * 0.001, "double")
    trades = fills.fill_orders(orders, prices, slippage=F.lit(0.1) * F.col("qty") / 100, fee=tiered("qty_exec")).orderBy("seq").collect()
    assert [(round(t.px_exec, 9), t.fee) for t in trades] == [(11.0, 1.0), (40.0, 3.0)]
    assert [t.fee for t in fills.fill_orders(orders, prices).orderBy("seq").collect()] == [1.0, 7.5]
