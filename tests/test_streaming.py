from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from tarmac.streaming import boarding, order_changes
from tests.oracle import assert_matches


def test_boarding_stream_matches_sql(spark, mid_dir):
    assert_matches(boarding.boarding_pass_stream_job(spark, mid_dir), boarding.BOARDING_PASS_STREAM_SQL, mid_dir)


def test_boarding_stream_on_odd_rows(spark, odd_dir):
    assert_matches(boarding.boarding_pass_stream_job(spark, odd_dir), boarding.BOARDING_PASS_STREAM_SQL, odd_dir)


def test_order_stream_matches_sql(spark, mid_dir):
    assert_matches(order_changes.order_sync_stream_job(spark, mid_dir), order_changes.ORDER_SYNC_STREAM_SQL, mid_dir)


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Cut a table into files kept outside the stream's folder until released."""
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _release(path: str, into: str) -> None:
    os.makedirs(into, exist_ok=True)
    os.rename(path, os.path.join(into, os.path.basename(path)))


@pytest.mark.parametrize("which", ["boarding", "orders"])
def test_restart_from_checkpoint_gives_same_result(spark, mid_dir, tmp_path, which):
    name = "boarding_passes" if which == "boarding" else "shop_orders"
    staged = _split(os.path.join(mid_dir, f"{name}.parquet"), str(tmp_path / "staged"), 3)
    src = str(tmp_path / "src")
    root = str(tmp_path / "job")
    run = boarding.run_boarding_stream if which == "boarding" else order_changes.run_order_stream
    _release(staged[0], src)
    _release(staged[1], src)
    first = run(spark, src, root, f"restart_{which}").count()
    # Stop, add the last file, restart from the same checkpoint.
    _release(staged[2], src)
    final = run(spark, src, root, f"restart_{which}")
    assert first < final.count()
    sql = boarding.BOARDING_PASS_STREAM_SQL if which == "boarding" else order_changes.ORDER_SYNC_STREAM_SQL
    assert_matches(final, sql, mid_dir)


def test_order_stream_takes_many_small_files_at_once(spark, small_dir, tmp_path):
    src, root = tmp_path / "src", tmp_path / "job"
    for path in _split(os.path.join(small_dir, "shop_orders.parquet"), str(tmp_path / "staged"), 6):
        _release(path, str(src))
    assert_matches(order_changes.run_order_stream(spark, str(src), str(root), "many_files"), order_changes.ORDER_SYNC_STREAM_SQL, small_dir)
    assert [f for f in os.listdir(root / "checkpoint" / "commits") if f.isdigit()] == ["0"]
    assert not (root / "checkpoint" / "state").exists()


def test_boarding_stream_takes_many_small_files_at_once(spark, small_dir, tmp_path):
    src, root = tmp_path / "src", tmp_path / "job"
    for path in _split(os.path.join(small_dir, "boarding_passes.parquet"), str(tmp_path / "staged"), 6):
        _release(path, str(src))
    assert_matches(boarding.run_boarding_stream(spark, str(src), str(root)), boarding.BOARDING_PASS_STREAM_SQL, small_dir)
    assert [f for f in os.listdir(root / "checkpoint" / "commits") if f.isdigit()] == ["0"]
    assert not (root / "checkpoint" / "state").exists()
