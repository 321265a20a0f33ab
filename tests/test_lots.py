"""Tax lots and the cost of orders against a share-by-share loop and by hand."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import activity, lots

DAYS = [dt.date(2026, 3, d) for d in (2, 3, 4)]
TRADES = "trade_date date, seq long, desk_id string, symbol string, side string, qty_exec long, px_exec double"


def _lots_share_by_share(rows):
    """(open, close or None, side) -> shares, moving one share at a time."""
    waiting, found = {}, {}
    for day, seq, desk, symbol, side, qty, _ in sorted(rows, key=lambda r: r[:2]):
        bought = (side == "BUY") == (qty > 0)
        queue = waiting.setdefault((desk or "US_AGENCY", symbol), [])
        for _ in range(abs(qty)):
            if queue and queue[0][1] != bought:
                opened, was_bought = queue.pop(0)
                lot = (opened, (day, seq), "LONG" if was_bought else "SHORT")
                found[lot] = found.get(lot, 0) + 1
            else:
                queue.append(((day, seq), bought))
    for queue in waiting.values():
        for opened, bought in queue:
            lot = (opened, None, "LONG" if bought else "SHORT")
            found[lot] = found.get(lot, 0) + 1
    return found


def test_lots_equal_a_share_by_share_loop(spark):
    r = random.Random(5)
    # Seqs far apart, one very large trade, negative and zero quantities, and one symbol with most trades.
    rows = [
        (r.choice(DAYS), seq * 1_000_003, r.choice(["D", None]), r.choice("AAAAAB"), r.choice(["BUY", "SELL", "buy"]), r.choice([-3, 0, 1, 2, 7, 20]), float(r.randint(90, 110)))
        for seq in range(240)
    ] + [(DAYS[1], 7, "D", "A", "BUY", 900, 100.0), (DAYS[0], 8, "D", "ONE", "SELL", 5, 1.0)]
    price = {row[:2]: row[6] for row in rows}
    want = _lots_share_by_share(rows)
    trades = spark.createDataFrame(rows, TRADES).withColumn("slice", F.lit("clash"))
    for chunk_rows in (200_000, 30, 1):
        got = lots.tax_lots(trades, chunk_rows).collect()
        key = lambda x: ((x.open_date, x.open_seq), (x.close_date, x.close_seq) if x.close_date else None, x.side)
        assert len(got) == len(want) and {key(x): x.shares for x in got} == want
        for x in got:
            (opened, closed, side) = key(x)
            up = price[closed] - price[opened] if closed else None
            assert x.gain == (None if up is None else x.shares * (up if side == "LONG" else -up))
    assert lots.tax_lots(trades.limit(0)).collect() == []


def test_orders_are_costed_against_the_price_when_sent(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2026-03-02 {text}")
    day = DAYS[0]
    quotes = [("A", "09:30:00", 10.0), ("A", "10:00:30", 11.0), ("A", "10:00:30", 12.0), ("A", "10:00:40", float("nan")), ("A", "11:00:00", 20.0)]
    orders = [("late", at("10:00:35"), "BUY", 100), ("same", at("10:00:30"), "sell", 100), ("next", at("10:59:59"), None, 10), ("early", at("08:00:00"), "BUY", 10), ("untimed", None, "BUY", None)]
    flow = [(o, day, i, "c", "D", "A", s, "MKT", q, None, None, ts) for i, (o, ts, s, q) in enumerate(orders)]
    flow += [("late", day, 99, "c", "D", "A", "SELL", "MKT", 1, None, None, at("11:30:00")), ("unquoted", day, 100, "c", "D", "B", "BUY", "MKT", 1, None, None, at("10:00:00"))]
    done = [("late", 60, 12.5, 1.0), ("late", 20, 11.5, 2.0), ("same", 150, 11.0, 1.0), ("unquoted", 1, 5.0, 1.0), (None, 1, 1.0, 1.0)]
    found = activity.implementation_shortfall(
        spark.createDataFrame(flow, schemas.ORDER_FLOW),
        spark.createDataFrame(done, "order_id string, qty_exec long, px_exec double, fee double"),
        spark.createDataFrame([(s, day, at(t), m, None) for s, t, m in quotes], schemas.QUOTE_TICKS),
        spark.createDataFrame([(day, "A", 13.0)], schemas.EOD_MARKS),
    ).collect()
    got = {r.order_id: (r.arrival_mid, r.filled, r.fees, r.exec_cost, r.missed_cost) for r in found}
    assert got == {
        "late": (12.0, 80, 3.0, 20.0, 20.0),
        "same": (12.0, 150, 1.0, 150.0, 0.0),
        "next": (12.0, 0, 0.0, 0.0, 10.0),
        "early": (10.0, 0, 0.0, 0.0, 30.0),
        "untimed": (10.0, 0, 0.0, 0.0, 0.0),
        "unquoted": (None, 1, 1.0, None, None),
    }
    assert all(math.copysign(1, v) == 1 for r in got.values() for v in r[3:] if v == 0)
