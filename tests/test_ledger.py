"""The position ledger, cash and the P&L snapshot on small trades built here."""

import datetime as dt
import random

from collections import Counter
import pytest
from pyspark.sql import functions as F

from postrade.functions.money import exact_sum
from postrade import schemas
from postrade.operators import ledger, valuation
from postrade.sources import tables as src

DAY = dt.date(2025, 1, 2)


def _trades(spark, legs, desk="US_AGENCY", symbol="AAPL", fee=1.0, day=DAY):
    rows = [
        (day, i + 1, f"t{i + 1}", f"o{i + 1}", desk, symbol, side, q, p, fee, None)
        for i, (side, q, p) in enumerate(legs)
    ]
    return spark.createDataFrame(rows, schemas.TRADES)


def _leg(text):
    side, rest = text.split(" ")
    q, p = rest.split("@")
    return ("BUY" if side == "B" else "SELL", int(q), float(p))


# Expected ledger states: case, trades, shares, cost_basis, realised, cash.
CASES = [
    ("L1", "B 100@10, S 60@12", 40, 10.0, 120.0, -282.0),
    ("L2", "B 50@20", 50, 20.0, 0.0, -1001.0),
    ("L3", "B 100@10, S 50@12, B 50@20", 100, 15.0, 100.0, -1403.0),
    ("L4", "B 100@10, B 50@20, S 50@12", 100, 13.333333333, -66.666666667, -1403.0),
    ("L5", "B 10@10, S 10@11", 0, 0.0, 10.0, 8.0),
    ("L6", "S 10@100", -10, 0.0, 1000.0, 999.0),
    ("L7", "S 10@100, B 5@90", -5, -90.0, 1000.0, 548.0),
    ("L8", "B 10@10, S 20@12, B 10@11", 0, 10.0, 40.0, 27.0),
    ("L9", "B 10@10, S 20@12, B 10@11, S 5@13", -5, 10.0, 55.0, 91.0),
    ("L10", "S 10@100, B 20@90", 10, 180.0, 1000.0, -802.0),
    ("L11", "B 0@10", 0, 0.0, 0.0, -1.0),
]


@pytest.mark.parametrize("case, legs, shares, basis, realised, cash", CASES)
def test_ledger_cases(spark, case, legs, shares, basis, realised, cash):
    trades = _trades(spark, [_leg(x.strip()) for x in legs.split(",")])
    pos = ledger.daily_positions(trades).collect()[0]
    assert pos["shares"] == shares
    assert pos["cost_basis"] == pytest.approx(basis, abs=1e-6)
    assert pos["realised_pnl"] == pytest.approx(realised, abs=1e-6)
    assert ledger.desk_cash(trades).collect()[0]["cash"] == pytest.approx(cash)
    history = ledger.position_history(trades).orderBy("seq").collect()
    assert history[-1]["shares"] == shares
    assert history[-1]["cost_basis"] == pos["cost_basis"]
    assert history[-1]["realised_pnl"] == pos["realised_pnl"]


def test_lower_case_buy_books_as_a_sell(spark):
    trades = _trades(spark, [("buy", 10, 5.0)])
    assert ledger.daily_positions(trades).collect()[0]["shares"] == -10


def test_null_desk_books_to_default_and_repeats_apply_once(spark):
    t = _trades(spark, [("BUY", 100, 10.0), ("SELL", 60, 12.0)], desk=None)
    doubled = t.unionByName(t.filter(F.col("seq") == 2))
    pos = ledger.daily_positions(doubled).collect()
    assert len(pos) == 1 and pos[0]["desk_id"] == "US_AGENCY"
    assert (pos[0]["shares"], pos[0]["realised_pnl"]) == (40, 120.0)


# Snapshot cases: trades, mark (None: no mark), unreal, total, exposure, count, net.
SNAPSHOTS = [
    ("B 50@20", 21.0, 50.0, -951.0, 1050.0, 1, 49.0),
    ("B 50@20", None, 0.0, -1001.0, 1000.0, 1, -1.0),
    ("B 10@10, S 10@11", 11.0, 0.0, 18.0, 0.0, 1, 8.0),
    ("S 10@100", 100.0, -1000.0, 999.0, 1000.0, 1, -1.0),
]


@pytest.mark.parametrize("legs, mark, unreal, total, exposure, count, net", SNAPSHOTS)
def test_snapshot_cases(spark, legs, mark, unreal, total, exposure, count, net):
    trades = _trades(spark, [_leg(x.strip()) for x in legs.split(",")])
    marks_rows = [(DAY, "AAPL", mark)] if mark is not None else []
    marks = spark.createDataFrame(marks_rows, "trade_date date, symbol string, mid double")
    snap = valuation.pnl_snapshot(trades, ledger.daily_positions(trades), marks).collect()[0]
    assert snap["unreal_pnl"] == pytest.approx(unreal)
    assert snap["total_pnl"] == pytest.approx(total)
    assert snap["gross_exposure"] == pytest.approx(exposure)
    assert snap["num_positions"] == count
    assert snap["net_pnl"] == pytest.approx(net)


def _brute_force(legs):
    s, b, r = 0, 0.0, 0.0
    for side, q, p in legs:
        if side == "BUY":
            s2 = s + q
            if s2 != 0:
                b = (b * s + p * q) / s2
        else:
            s2 = s - q
            r = r + (p - b) * q
            if s2 == 0:
                b = 0.0
        s = s2
    return s, b, r


def test_hot_keys_split_into_chunks_match_a_sequential_fold(spark):
    rng = random.Random(7)
    legs = []
    for _ in range(400):
        # Made-up trades in lots of 100 so the position often goes flat and short.
        legs.append((rng.choice(["BUY", "SELL"]), rng.choice([100, 200, 300]), round(rng.uniform(90, 110), 2)))
    hot = _trades(spark, legs, symbol="HOT")
    cold = _trades(spark, legs[:5], symbol="COLD")
    both = hot.unionByName(cold)
    want = _brute_force(legs)
    for chunk_rows in (None, 7, 50, 1000):
        pos = {r["symbol"]: r for r in ledger.daily_positions(both, chunk_rows=chunk_rows).collect()}
        assert pos["HOT"]["shares"] == want[0]
        assert pos["HOT"]["cost_basis"] == pytest.approx(want[1], rel=1e-9, abs=1e-9)
        assert pos["HOT"]["realised_pnl"] == pytest.approx(want[2], rel=1e-9, abs=1e-6)
        assert pos["COLD"]["cost_basis"] == _brute_force(legs[:5])[1]
    history = ledger.position_history(both, chunk_rows=7).filter(F.col("symbol") == "HOT").orderBy("seq").collect()
    assert [h["shares"] for h in history][-1] == want[0]
    assert history[-1]["realised_pnl"] == pytest.approx(want[2], rel=1e-9, abs=1e-6)


def test_history_last_rows_equal_positions_and_running_cash_ends_at_desk_cash(spark, data_dir):
    trades = src.executions_once(spark, f"{data_dir}/odd")
    pos = {(r["trade_date"], r["desk_id"], r["symbol"]): r for r in ledger.daily_positions(trades).collect()}
    last = (
        ledger.position_history(trades)
        .groupBy(*ledger.POS_KEY)
        .agg(F.max_by(F.struct("shares", "cost_basis", "realised_pnl"), "seq").alias("st"))
        .collect()
    )
    assert len(last) == len(pos)
    for r in last:
        p = pos[(r["trade_date"], r["desk_id"], r["symbol"])]
        assert (r["st"]["shares"], r["st"]["cost_basis"], r["st"]["realised_pnl"]) == (
            p["shares"],
            p["cost_basis"],
            p["realised_pnl"],
        )
    cash = {(r["trade_date"], r["desk_id"]): r["cash"] for r in ledger.desk_cash(trades).collect()}
    running = (
        ledger.running_cash(trades, chunk_rows=50)
        .groupBy("trade_date", "desk_id")
        .agg(F.max_by("cash", "seq").alias("cash"))
        .collect()
    )
    assert {(r["trade_date"], r["desk_id"]): r["cash"] for r in running} == cash


def test_running_totals_are_cut_by_trades_wherever_their_seqs_lie(spark):
    r = random.Random(4)
    # 200 trades a million seqs apart, then 100 next to each other.
    seqs = [i * 1_000_000 for i in range(200)] + [10**9 + i for i in range(100)]
    values = [r.randint(-50, 50) / 4 for _ in seqs]
    rows = spark.createDataFrame([(DAY, s, "D", v) for s, v in zip(seqs, values)], "trade_date date, seq long, desk_id string, v double")
    found = ledger.running_total(rows, "v", chunk_rows=40).orderBy("seq").collect()
    assert [x.total for x in found] == [sum(values[: i + 1]) for i in range(len(values))]
    sizes = Counter(x["_chunk"] for x in found).values()
    assert 5 <= len(sizes) <= 9 and max(sizes) <= 80


def test_pnl_identity_holds_without_exact_short_closes(spark, data_dir):
    from postrade.plans import queries as q

    for r in q.pnl_identity_check(spark, f"{data_dir}/sf0.01").collect():
        if r["exact_short_closes"] == 0:
            assert abs(r["gap"]) <= 1e-6 * max(1.0, abs(r["fees"]) * 1e3)


def test_cash_carried_by_the_fold_equals_desk_cash_with_copies_and_split_keys(spark, data_dir):
    raw = src.executions(spark, f"{data_dir}/odd")
    once = src.executions_once(spark, f"{data_dir}/odd")
    want = {(r["trade_date"], r["desk_id"]): r["cash"] for r in ledger.desk_cash(once).collect()}
    for chunk_rows in (None, 5):
        parts = (
            ledger.positions_with_cash(raw.unionByName(raw), chunk_rows=chunk_rows)
            .groupBy("trade_date", "desk_id")
            .agg(F.sum("cash_units").alias("u"), F.sum("cash_billionths").alias("b"), F.sum("cash_odd").alias("o"))
            .collect()
        )
        got = {}
        for r in parts:
            exact = float(r["u"]) + float(r["b"]) / 1e9
            got[(r["trade_date"], r["desk_id"])] = (r["o"] if r["o"] is not None else exact) + 0.0
        assert got == want


def test_desk_pnl_over_raw_rows_equals_snapshot_over_distinct_trades(spark, data_dir):
    raw = src.executions(spark, f"{data_dir}/odd")
    once = src.executions_once(spark, f"{data_dir}/odd")
    marks = src.eod_marks_once(spark, f"{data_dir}/odd")
    want = sorted(valuation.pnl_snapshot(once, ledger.daily_positions(once), marks).collect())
    got = sorted(valuation.desk_pnl(raw.unionByName(raw), marks).collect())
    assert got == want


def test_history_over_copied_rows_equals_history_over_distinct_trades(spark, data_dir):
    raw = src.executions(spark, f"{data_dir}/odd")
    once = src.executions_once(spark, f"{data_dir}/odd")
    want = sorted(ledger.position_history(once).collect())
    assert sorted(ledger.position_history(raw.unionByName(raw)).collect()) == want
    # Copies raise a key's row count and so move the chunk boundaries of split keys,
    # which then agree to rounding, as chunked folds do.
    got = sorted(ledger.position_history(raw.unionByName(raw), chunk_rows=5).collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:6] == w[:6]
        assert g["cost_basis"] == pytest.approx(w["cost_basis"], rel=1e-9, abs=1e-9)
        assert g["realised_pnl"] == pytest.approx(w["realised_pnl"], rel=1e-9, abs=1e-6)


def test_key_load_reports_the_chunks_the_fold_uses(spark, data_dir):
    raw = src.executions(spark, f"{data_dir}/odd")
    for chunk_rows in (5, None):
        load = {(r["trade_date"], r["desk_id"], r["symbol"]): r for r in ledger.key_load(raw, chunk_rows).collect()}
        chunked, _ = ledger._assign_chunks(ledger.booked(raw), chunk_rows)
        used = {
            (r["trade_date"], r["desk_id"], r["symbol"]): r["k"]
            for r in chunked.groupBy(*ledger.POS_KEY).agg(F.count_distinct("chunk").alias("k")).collect()
        }
        assert {key: r["chunks"] for key, r in load.items()} == used
        assert all(r["split"] == (chunk_rows is not None and r["trades"] > chunk_rows) for r in load.values())
    day_shares = {}
    for r in load.values():
        day_shares[r["trade_date"]] = day_shares.get(r["trade_date"], 0.0) + r["share_of_day"]
    assert all(abs(v - 1.0) < 1e-9 for v in day_shares.values())


def test_drawdown_closes_at_snapshot_net_pnl_and_is_independent_of_chunking(spark, data_dir):
    raw = src.executions(spark, f"{data_dir}/odd")
    marks = src.eod_marks_once(spark, f"{data_dir}/odd")
    snap = {(r["trade_date"], r["desk_id"]): r for r in valuation.desk_pnl(raw, marks).collect()}
    whole = {(r["trade_date"], r["desk_id"]): r for r in valuation.desk_drawdown(raw, marks).collect()}
    cut = {(r["trade_date"], r["desk_id"]): r for r in valuation.desk_drawdown(raw, marks, chunk_rows=5).collect()}
    assert set(whole) == set(snap) == set(cut)
    for key, r in whole.items():
        assert r["close_net_pnl"] == pytest.approx(snap[key]["net_pnl"], rel=1e-9, abs=1e-6)
        assert r["low_net_pnl"] <= r["close_net_pnl"]
        assert r["max_drawdown"] >= 0.0
        for c in ("low_net_pnl", "close_net_pnl", "max_drawdown"):
            assert cut[key][c] == pytest.approx(r[c], rel=1e-9, abs=1e-6), (key, c)


def test_drawdown_by_brute_force_on_a_small_day(spark):
    # Made-up trades: buy 100 at 10 (fee 1), sell 50 at 12 (fee 1), buy 10 at 9 (fee 1);
    # closing mark 8, and a second symbol without a mark valued at its basis.
    legs = [("BUY", 100, 10.0), ("SELL", 50, 12.0), ("BUY", 10, 9.0)]
    trades = _trades(spark, legs).unionByName(
        spark.createDataFrame([(DAY, 4, "t4", "o4", "US_AGENCY", "NOMARK", "BUY", 5, 20.0, 1.0, None)], schemas.TRADES)
    )
    marks = spark.createDataFrame([(DAY, "AAPL", 8.0)], "trade_date date, symbol string, mid double")
    # Net after each trade: cash + shares × mark (basis for NOMARK).
    nets = [-1001.0 + 800.0, -1001.0 + 599.0 + 400.0, -1001.0 + 599.0 - 91.0 + 480.0]
    nets.append(nets[-1] - 101.0 + 100.0)
    peak, fall = 0.0, 0.0
    for n in nets:
        peak = max(peak, n)
        fall = max(fall, peak - n)
    r = valuation.desk_drawdown(trades, marks).collect()[0]
    assert r["trades"] == 4
    assert r["low_net_pnl"] == pytest.approx(min(nets))
    assert r["close_net_pnl"] == pytest.approx(nets[-1])
    assert r["max_drawdown"] == pytest.approx(fall)


def test_chunks_stay_small_wherever_the_seqs_lie(spark):
    """Clustered seqs, one far outlier and copies of every other trade."""
    seqs = [*range(100), *range(5000, 5300), 10**12]
    columns = "trade_date date, seq long, desk_id string, symbol string, side string, qty_exec long, px_exec double"
    day = dt.date(2026, 3, 2)
    trades = spark.createDataFrame([(day, s, "D", "S", "BUY", 1, 1.0) for s in seqs], columns)
    copied = trades.unionAll(trades.where("seq % 2 = 0"))
    plans = []
    for rows in (trades, copied):
        chunked, split = ledger._assign_chunks(ledger.booked(rows), 50)
        assert split
        plans.append({r["seq"]: r["chunk"] for r in chunked.select("seq", "chunk").collect()})
    sizes = Counter(plans[0].values())
    assert plans[0] == plans[1] and max(sizes.values()) <= 100 and len(sizes) <= 9


def test_money_sums_survive_any_size(spark):
    big = [1e45, -3.5, 2.25, 1e30, float("nan")]
    frame = spark.createDataFrame([(k, v) for k, n in (("a", 2), ("b", 4), ("c", 5)) for v in big[-n - 1 if n == 5 else 0 : n]], "k string, v double")
    got = {r["k"]: r["s"] for r in frame.groupBy("k").agg(exact_sum(F.col("v")).alias("s")).collect()}
    assert got["a"] == 1e45 and got["b"] == 1e45 + 1e30 and got["c"] != got["c"]
    positions = spark.createDataFrame([(dt.date(2026, 3, 2), "D", s, 10, 1.0, 1e39) for s in "xy"], schemas.POSITIONS)
    marks = spark.createDataFrame([], schemas.EOD_MARKS)
    assert valuation.desk_valuation(valuation.mark_positions(positions, marks)).first()["realised_pnl"] == 2e39
