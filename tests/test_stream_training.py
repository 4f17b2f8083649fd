"""A regression trained on a stream equals one trained on the whole table, however the stream is cut."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from tabml.plans.linear_jobs import linreg_job
from tabml.session import read_table
from tabml.streaming.training import VALUES, _replace_earlier, stream_linear_training


def test_streamed_batches_and_restarts_give_the_weights_of_the_whole_table(spark, tiny, tmp_path):
    deliveries = read_table(spark, tiny, "observations")
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "model", "checkpoint"))
    want = {r["term"]: r["weight"] for r in linreg_job(spark, tiny).collect()}
    late = F.col("ingested_at") >= F.lit("2026-04-01").cast("timestamp")
    # the later part comes first, so earlier deliveries of its rows must not replace them
    for part in (deliveries.where(late), deliveries.where(~late)):
        part.coalesce(1).write.mode("append").parquet(source)
        got = {r["term"]: r["weight"] for r in stream_linear_training(spark, source, table, checkpoint).collect()}
    assert got.keys() == want.keys() and all(abs(got[t] - want[t]) < 1e-6 for t in want)
    again = {r["term"]: r["weight"] for r in stream_linear_training(spark, source, table, checkpoint).collect()}
    assert again == got


class _State:
    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_replaces_the_deliveries_of_many_rows():
    def batch(*rows):
        return pd.DataFrame([(row, arrived, usable, *[value] * len(VALUES)) for row, arrived, usable, value in rows],
                            columns=["row_id", "arrived", "usable", *VALUES])

    def changes(*batches):
        return sorted((r["sign"], r["y"]) for part in _replace_earlier((0,), iter(batches), state) for _, r in part.iterrows())
    state = _State()
    assert changes(batch((1, 5, True, 1.0), (2, 5, True, 2.0)), batch((1, 6, True, 3.0), (3, 5, False, 0.0))) == [(1.0, 2.0), (1.0, 3.0)]
    assert changes(batch((1, 4, True, 9.0), (2, 7, False, 0.0), (3, 8, True, 4.0))) == [(-1.0, 2.0), (1.0, 4.0)]
    assert changes(batch((1, 6, True, 3.0))) == []
