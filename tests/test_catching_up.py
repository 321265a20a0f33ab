"""Late orders and foreign day folders under roots that already hold settled days."""

import json
import os

import pytest
from pyspark.sql import functions as F

from postrade.operators import digest
from postrade.plans import settle
from postrade.sources import imports, published, sinks
from postrade.sources import tables as src


def _files(root, table, date):
    folder = sinks.partition_path(root, table, date)
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def test_late_orders_change_only_their_dates(spark, data_dir, out_dir):
    folder = f"{data_dir}/odd"
    orders = src.order_flow(spark, folder)
    days = [r.trade_date for r in orders.select("trade_date").distinct().orderBy("trade_date").limit(3).collect()]
    orders, quotes = orders.where(F.col("trade_date").isin(days)), src.quote_ticks(spark, folder)
    late = (F.col("trade_date") == days[2]) | ((F.col("trade_date") == days[1]) & (F.col("seq") % 50 == 0))
    settle.settle_days(spark, orders.where(~late), quotes, f"{out_dir}/a", seed=1)
    before = {t: _files(f"{out_dir}/a", t, days[0]) for t in [*sinks.TABLE_ORDER, sinks.MANIFEST]}
    found = settle.settle_late_orders(spark, orders, quotes, f"{out_dir}/a", seed=1).orderBy("trade_date").collect()
    assert [r.action for r in found] == ["KEPT", "RESETTLED", "NEW"] and found[0].new_orders == 0 < found[1].new_orders
    assert before == {t: _files(f"{out_dir}/a", t, days[0]) for t in before}
    settle.settle_days(spark, orders, quotes, f"{out_dir}/b", seed=1)
    assert digest.compare_runs(spark, f"{out_dir}/a", f"{out_dir}/b").where("NOT same").count() == 0
    again = settle.settle_late_orders(spark, orders, quotes, f"{out_dir}/a", seed=1).collect()
    assert {(r.action, r.new_orders) for r in again} == {("KEPT", 0)}


@pytest.fixture()
def day_folders(out_dir):
    """Three days as single files: one sound, one with a wrong count, one without meta.json."""
    order = {"seq": 1, "order_id": "o", "symbol": "A", "qty": 5, "unknown": 1}
    for day, n in (("2026-03-02", 1), ("2026-03-03", 2), ("2026-03-04", None)):
        os.makedirs(f"{out_dir}/in/{day}")
        files = {
            "orders.jsonl": json.dumps(order) + "\n",
            "trades.jsonl": "",
            "positions.csv": "realised_pnl,shares,symbol,desk_id\n2.5,3,A,D\n",
            "pnl.csv": "",
        }
        if n:
            files["meta.json"] = json.dumps({"rows": {"orders": n, "trades": 0, "positions": 1, "pnl": 0}}, indent=2)
        for name, text in files.items():
            with open(f"{out_dir}/in/{day}/{name}", "w") as f:
                f.write(text)
    return f"{out_dir}/in"


def test_only_sound_day_folders_are_published(spark, day_folders, out_dir):
    root = f"{out_dir}/published"
    found = imports.import_day_folders(spark, day_folders, root).orderBy("trade_date").collect()
    assert [(r.orders, r.positions, r.accepted, r.realised_pnl) for r in found] == [(1, 1, True, 2.5), (1, 1, False, None), (1, 1, False, None)]
    position = published.read_days(spark, root, "positions", "2026-03-01", "2026-03-31").collect()
    assert [(p.desk_id, p.symbol, p.shares, p.cost_basis) for p in position] == [("D", "A", 3, None)]
    assert sorted(os.listdir(f"{day_folders}/rejected")) == ["2026-03-03", "2026-03-04"]
    assert sorted(os.listdir(day_folders)) == ["2026-03-02", "rejected"]


def test_only_files_without_seqs_are_numbered(spark, out_dir, capsys):
    lines = {"2026-03-02": [{"seq": 7}, {"seq": 5}], "2026-03-03": [{"order_id": "first"}, {"order_id": "second"}]}
    for day, rows in lines.items():
        os.makedirs(f"{out_dir}/{day}")
        with open(f"{out_dir}/{day}/orders.jsonl", "w") as f:
            f.writelines(json.dumps(row) + "\n" for row in rows)
    found = published.read_folders(spark, out_dir, "orders", list(lines)).orderBy("trade_date", "seq").collect()
    assert [(r.seq, r.order_id) for r in found] == [(5, None), (7, None), (1, "first"), (2, "second")]
    capsys.readouterr()
    published.read_folders(spark, out_dir, "orders", ["2026-03-02"]).explain()
    assert "Exchange" not in capsys.readouterr().out
