"""Predictions by day: a repeated run replaces its own days and keeps the others."""

from __future__ import annotations

import datetime

from tabml.plans.scoring import write_by_day


def test_days_are_replaced_and_hold_one_small_file(spark, tmp_path):
    path, first, second = str(tmp_path / "days"), datetime.date(2026, 1, 1), datetime.date(2026, 1, 2)

    def write(rows):
        write_by_day(spark.createDataFrame(rows, "row_id long, day date, prediction double").repartition(6), path)
    write([(i, first if i < 30 else second, 1.0) for i in range(60)])
    for _ in range(2):
        write([(i, second, 2.0) for i in range(30, 50)])
    got = {(r["row_id"], r["prediction"]) for r in spark.read.parquet(path).collect()}
    assert got == {(i, 1.0) for i in range(30)} | {(i, 2.0) for i in range(30, 50)}
    assert len(list((tmp_path / "days").glob("day=2026-01-02/*.parquet"))) == 1
