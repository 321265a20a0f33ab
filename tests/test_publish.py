"""Publishing, manifests, reading back, text formats, digests and run comparison."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from postrade import schemas
from postrade.operators import digest
from postrade.plans import settle
from postrade.sources import published, sinks
from postrade.sources import tables as src

D1, D2 = dt.date(2025, 1, 2), dt.date(2025, 1, 3)


def _day_tables(spark, days):
    orders = spark.createDataFrame(
        [(d, i, f"o{i}", "c", "US_AGENCY", "AAPL", "BUY", "MKT", 100, None, None, None) for i, d in enumerate(days)],
        schemas.ORDERS,
    )
    trades = spark.createDataFrame(
        [(d, i, f"t{i}", f"o{i}", "US_AGENCY", "AAPL", "BUY", 100, 10.0, 1.0, None) for i, d in enumerate(days)],
        schemas.TRADES,
    )
    positions = spark.createDataFrame([(d, "US_AGENCY", "AAPL", 100, 10.0, 0.0) for d in days], schemas.POSITIONS)
    pnl = spark.createDataFrame(
        [(d, "US_AGENCY", -1001.0, 0.0, 0.0, -1001.0, 1000.0, 1, -1.0) for d in days], schemas.PNL
    )
    return {"orders": orders, "trades": trades, "positions": positions, "pnl": pnl}


def test_publish_refuses_existing_dates_then_overwrites(spark, out_dir):
    counts = sinks.publish_days(spark, _day_tables(spark, [D1, D2]), out_dir, seed=42)
    assert {(r["trade_date"], r["table_name"], r["rows"]) for r in counts.collect()} == {
        (d, t, 1) for d in (D1, D2) for t in sinks.TABLE_ORDER
    }
    before = sorted(os.listdir(f"{out_dir}/trades/trade_date={D2}"))
    with pytest.raises(FileExistsError):
        sinks.publish_days(spark, _day_tables(spark, [D1]), out_dir)
    # Overwrite D1 with no trades: the emptied table's partition is replaced too.
    tables = _day_tables(spark, [D1])
    tables["trades"] = tables["trades"].limit(0)
    sinks.publish_days(spark, tables, out_dir, overwrite=True, seed=None)
    assert published.read_days(spark, out_dir, "trades", D1, D1).count() == 0
    assert sorted(os.listdir(f"{out_dir}/trades/trade_date={D2}")) == before
    man = {r["trade_date"]: r for r in spark.read.schema(schemas.MANIFEST).json(f"{out_dir}/manifest").collect()}
    assert man[D1]["rows"]["trades"] == 0 and man[D1]["seed"] is None
    assert man[D2]["rows"]["orders"] == 1 and man[D2]["seed"] == 42
    assert man[D2]["engine_version"] == "0.1.0"


def test_read_days_skips_dates_without_manifest(spark, out_dir):
    sinks.publish_days(spark, _day_tables(spark, [D1, D2]), out_dir)
    # Withdraw D2's manifest the way an interrupted overwrite leaves it.
    sinks.begin_publish(spark, out_dir, [D2], sinks.TABLE_ORDER, overwrite=True)
    got = published.read_days(spark, out_dir, "trades", D1, D2).collect()
    assert [r["trade_date"] for r in got] == [D1]


def test_settle_days_then_resume_writes_nothing_new(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    orders, quotes = src.order_flow(spark, root), src.quote_ticks(spark, root)
    first = settle.settle_days(spark, orders, quotes, out_dir, seed=1)
    again = settle.resume_settle_days(spark, orders, quotes, out_dir, seed=1)
    assert again.filter("resumed").count() == 0
    a = {r["trade_date"]: tuple(r) for r in first.collect()}
    b = {r["trade_date"]: tuple(r)[:-1] for r in again.collect()}
    assert a == b
    with pytest.raises(FileExistsError):
        settle.settle_days(spark, orders, quotes, out_dir)


def test_settle_trade_date_checks_the_text(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    orders, quotes = src.order_flow(spark, root), src.quote_ticks(spark, root)
    for bad in ["2026-02-30", " 2026-03-02", "03/02/2026", "", "26-03-02"]:
        with pytest.raises(ValueError):
            settle.settle_trade_date(spark, bad, orders, quotes, out_dir)
    assert not os.path.exists(f"{out_dir}/manifest")
    row = settle.settle_trade_date(spark, "2026-3-7", orders, quotes, out_dir).collect()
    # A Saturday: no orders, yet one all-zero row and a manifest.
    assert [tuple(r) for r in row] == [(dt.date(2026, 3, 7), 0, 0, 0.0, 0.0, 0.0)]
    assert os.path.exists(f"{out_dir}/manifest/trade_date=2026-03-07")


def test_jsonl_lines_are_compact_ordered_and_round_trip(spark, out_dir):
    rows = [
        # Made-up trades: a null field, a fraction of a second and non-ASCII text.
        (D1, 3, "t3", None, "EU_CASH", "ÄBC1", "SELL", 5, 1.5, 1.0, dt.datetime(2025, 1, 2, 9, 30, 0, 250000)),
        (D1, 1, "t1", "o1", "US_AGENCY", "AAPL", "BUY", 100, 10.0, 1.0, dt.datetime(2025, 1, 2, 9, 31)),
        (D2, 2, "t2", "o2", "US_AGENCY", "AAPL", "BUY", 100, 10.0, 1.0, None),
    ]
    df = spark.createDataFrame(rows, schemas.TRADES)
    sinks.write_jsonl(df, out_dir, partitions=3)
    lines = sinks.read_jsonl_lines(spark, out_dir).orderBy("trade_date", "line").collect()
    assert [(r["trade_date"], r["line"], r["seq"]) for r in lines] == [(D1, 1, 1), (D1, 2, 3), (D2, 1, 2)]
    first = lines[0]["json"]
    assert " " not in first and first.startswith('{"trade_date":"2025-01-02","seq":1,')
    assert '"ts_exec":"2025-01-02T09:31:00"' in first
    assert '"order_id":null' in lines[1]["json"] and '"ts_exec":"2025-01-02T09:30:00.250000"' in lines[1]["json"]
    assert "ÄBC1" in lines[1]["json"]
    parsed = spark.read.schema(schemas.TRADES).json(spark.sparkContext.parallelize([r["json"] for r in lines]))
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, df.collect()))
    assert json.loads(lines[2]["json"])["ts_exec"] is None


def test_csv_round_trips_exactly(spark, out_dir):
    rows = [(D1, "US,AGENCY", 'A"B', 10, 1.0 / 3.0, -0.1), (D1, None, "X", -5, 1e-300, 5e14 + 0.25)]
    df = spark.createDataFrame(rows, schemas.POSITIONS)
    sinks.write_csv(df, out_dir)
    back = sinks.read_csv_rows(spark, out_dir, schemas.POSITIONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_day_folders_export_and_read_back(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    orders, quotes = src.order_flow(spark, root), src.quote_ticks(spark, root)
    settled = f"{out_dir}/settled"
    settle.settle_days(spark, orders, quotes, settled, seed=3)
    tables = {t: spark.read.schema(schemas.DAY_TABLES[t]).parquet(f"{settled}/{t}") for t in sinks.TABLE_ORDER}
    folders = f"{out_dir}/folders"
    out = sinks.export_day_folders(spark, tables, folders, seed=3)
    assert out.filter(F.col("file_name") == "meta.json").count() == out.select("trade_date").distinct().count()
    with pytest.raises(FileExistsError):
        sinks.export_day_folders(spark, tables, folders, seed=3)
    lo, hi = dt.date(2026, 3, 1), dt.date(2026, 3, 31)
    for t in sinks.TABLE_ORDER:
        a = published.read_days(spark, settled, t, lo, hi)
        b = published.read_days(spark, folders, t, lo, hi)
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_digest_ignores_layout_and_compare_runs_sees_changes(spark, data_dir, out_dir):
    root = f"{data_dir}/sf0.001"
    orders, quotes = src.order_flow(spark, root), src.quote_ticks(spark, root)
    a, b = f"{out_dir}/a", f"{out_dir}/b"
    settle.settle_days(spark, orders, quotes, a, seed=5)
    settle.settle_days(spark, orders.repartition(7), quotes.repartition(3), b, seed=5)
    da = {(r["trade_date"], r["table_name"]): r["digest"] for r in digest.table_digest(spark, a).collect()}
    db = {(r["trade_date"], r["table_name"]): r["digest"] for r in digest.table_digest(spark, b).collect()}
    assert da == db
    assert all(r["same"] for r in digest.compare_runs(spark, a, b).collect())
    c = f"{out_dir}/c"
    settle.settle_days(spark, orders.filter(F.col("seq") % 17 != 0), quotes, c, seed=5)
    cmp = digest.compare_runs(spark, a, c).collect()
    assert any(not r["same"] for r in cmp)
    dc = {(r["trade_date"], r["table_name"]): r["digest"] for r in digest.table_digest(spark, c).collect()}
    assert any(dc[k] != da[k] for k in da if k[1] == "orders")


def test_day_folders_with_other_headers(spark, out_dir):
    """Columns swapped on one day, missing on another, and a first day without any."""
    days = {"2026-03-02": "\n", "2026-03-03": "symbol,desk_id,realised_pnl,cost_basis,shares\nS,D,1.5,2.5,3\n", "2026-03-04": "desk_id,symbol,shares\nD,S,4\n"}
    for day, text in days.items():
        os.makedirs(f"{out_dir}/{day}")
        for name, content in (("positions.csv", text), ("meta.json", "{}")):
            with open(f"{out_dir}/{day}/{name}", "w") as f:
                f.write(content)
    found = published.read_days(spark, out_dir, "positions", "2026-03-01", "2026-03-31").orderBy("trade_date").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2026, 3, 3), "D", "S", 3, 2.5, 1.5),
        (dt.date(2026, 3, 4), "D", "S", 4, None, None),
    ]


def test_exported_lines_stay_in_order_after_an_overwrite(spark, out_dir):
    tables = _day_tables(spark, [D1, D2])
    row = tables["trades"].limit(1)
    tables["trades"] = row.drop("seq").crossJoin(spark.range(0, 4000, 1, 5).withColumnRenamed("id", "seq")).withColumn(
        "trade_date", F.when(F.col("seq") % 3 == 0, F.lit(D1)).otherwise(F.lit(D2))
    ).select(*schemas.TRADES.fieldNames())
    for overwrite in (False, True):
        sinks.export_day_folders(spark, tables, out_dir, overwrite=overwrite)
        for d in (D1, D2):
            folder, seqs = f"{out_dir}/{d}/trades.jsonl", []
            for name in sorted(n for n in os.listdir(folder) if n.startswith("part-")):
                with open(f"{folder}/{name}") as f:
                    seqs += [json.loads(line)["seq"] for line in f]
            assert seqs == sorted(seqs) and len(seqs) == len(set(seqs)) > 1000
    with pytest.raises(FileExistsError):
        sinks.export_day_folders(spark, tables, out_dir)


def test_one_microsecond_changes_the_digest(spark, out_dir):
    for run, micro in (("a", 1), ("b", 2)):
        tables = _day_tables(spark, [D1])
        tables["trades"] = tables["trades"].withColumn("ts_exec", F.lit(dt.datetime(2026, 3, 2, 10, 0, 0, micro)).cast("timestamp_ntz"))
        sinks.publish_days(spark, tables, f"{out_dir}/{run}")
    same = {r["table_name"]: r["same"] for r in digest.compare_runs(spark, f"{out_dir}/a", f"{out_dir}/b").collect()}
    assert not same["trades"] and same["orders"]
    a, b = ({r["table_name"]: r["digest"] for r in digest.table_digest(spark, f"{out_dir}/{x}").collect()} for x in "ab")
    assert a["trades"] != b["trades"] and a["orders"] == b["orders"]


def test_resuming_redoes_a_half_written_date_only(spark, data_dir, out_dir):
    root = f"{data_dir}/odd"
    days = F.col("trade_date") <= dt.date(2026, 3, 4)
    orders, quotes = src.order_flow(spark, root).where(days), src.quote_ticks(spark, root).where(days)
    whole = settle.settle_days(spark, orders, quotes, f"{out_dir}/run", seed=1).collect()
    half = whole[0]["trade_date"]
    # The run stopped before this date's manifest: one table is there, with foreign rows.
    os.rename(f"{out_dir}/run/manifest/trade_date={half}", f"{out_dir}/withdrawn")
    os.rename(f"{out_dir}/run/positions/trade_date={half}", f"{out_dir}/lost")
    files = {f: os.stat(os.path.join(f)).st_mtime_ns for d, _, names in os.walk(f"{out_dir}/run") for f in (os.path.join(d, n) for n in names) if f"={half}" not in d and "trade_date=" in d}
    settle.resume_settle_days(spark, orders, quotes, f"{out_dir}/run", seed=1).collect()
    assert all(os.stat(f).st_mtime_ns == t for f, t in files.items())
    settle.settle_days(spark, orders, quotes, f"{out_dir}/again", seed=1)
    assert all(r["same"] for r in digest.compare_runs(spark, f"{out_dir}/run", f"{out_dir}/again").collect())


def test_trade_date_text_ends_with_the_day():
    assert settle.parse_trade_date("2026-3-5") == dt.date(2026, 3, 5)
    for text in ("2026-3-5\n", " 2026-3-5", "2026-3-5 "):
        with pytest.raises(ValueError):
            settle.parse_trade_date(text)


def test_export_writes_resent_rows_once(spark, out_dir):
    tables = _day_tables(spark, [D1, D2, D2])
    for t in ("orders", "trades"):
        tables[t] = tables[t].unionByName(tables[t])
    tables |= {t: tables[t].distinct() for t in ("positions", "pnl")}
    found = sinks.export_day_folders(spark, tables, out_dir, copies=True).collect()
    assert {(r.trade_date, r.file_name): r.rows for r in found if r.file_name.endswith("jsonl")} == {
        (d, f): n for d, n in ((D1, 1), (D2, 2)) for f in ("orders.jsonl", "trades.jsonl")
    }
    assert [r.seq for r in published.read_days(spark, out_dir, "orders", D1, D2).orderBy("seq").collect()] == [0, 1, 2]


def test_rows_are_compared_by_their_digest(spark, out_dir, capsys):
    for run, copies in (("a", 2), ("b", 3)):
        tables = _day_tables(spark, [D1])
        tables["orders"] = tables["orders"].crossJoin(spark.range(copies)).drop("id")
        sinks.publish_days(spark, tables, f"{out_dir}/{run}")
    compared = digest.compare_runs(spark, f"{out_dir}/a", f"{out_dir}/b")
    assert {r.table_name: (r.rows_a, r.rows_b, r.same) for r in compared.collect()} == {
        "orders": (2, 3, False), "trades": (1, 1, True), "positions": (1, 1, True), "pnl": (1, 1, True)
    }
    capsys.readouterr()
    compared.explain()
    assert "sha2(" in capsys.readouterr().out
