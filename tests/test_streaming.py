"""Streaming upserts survive restarts: replays neither lose nor double-count deliveries."""

from __future__ import annotations

import datetime
from tabml.streaming.jobs import stream_model_metrics, stream_upsert_current


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, "row_id long, ingested_at timestamp, y double")


def test_upsert_stream_restarts_from_checkpoint(spark, tmp_path):
    t0 = datetime.datetime(2026, 1, 1)
    src = str(tmp_path / "in")
    first = [(1, t0, 1.0), (2, t0, 2.0), (2, t0, 2.0), (3, t0, 3.0)]
    _deliveries(spark, first).coalesce(1).write.mode("append").parquet(src)
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    got = {r["row_id"]: r["y"] for r in stream_upsert_current(spark, src, table, ckpt).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 3.0}
    late = t0 + datetime.timedelta(days=3)
    second = [(1, late, 10.0), (3, t0 - datetime.timedelta(days=1), 99.0), (4, late, 4.0), (4, late, 5.0)]
    _deliveries(spark, second).coalesce(1).write.mode("append").parquet(src)
    got = {r["row_id"]: r["y"] for r in stream_upsert_current(spark, src, table, ckpt).collect()}
    # row 4 has two different deliveries at its latest time, so it is left out
    assert got == {1: 10.0, 2: 2.0, 3: 3.0}
    again = {r["row_id"]: r["y"] for r in stream_upsert_current(spark, src, table, ckpt).collect()}
    assert again == got


def test_metrics_stream_counts_each_row_once(spark, tmp_path):
    src = str(tmp_path / "scored")
    rows = [(1, 1, 0.9, None, None), (1, 0, 0.8, None, None), (2, None, None, 3.0, 1.0)]
    schema = "model_id int, label int, score double, target double, prediction double"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    table, ckpt = str(tmp_path / "m"), str(tmp_path / "ckpt")
    stream_model_metrics(spark, src, table, ckpt)
    spark.createDataFrame([(1, 1, 0.2, None, None)], schema).coalesce(1).write.mode("append").parquet(src)
    got = {r["model_id"]: r for r in stream_model_metrics(spark, src, table, ckpt).collect()}
    assert got[1]["n_clf"] == 3 and abs(got[1]["accuracy"] - 1 / 3) < 1e-12
    assert got[2]["n_reg"] == 1 and got[2]["mse"] == 4.0 and got[1]["mse"] is None
