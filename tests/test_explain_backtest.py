"""Contributions to a tree's predictions and the walk-forward test against their definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
from tabml.plans import backtest
from tabml.plans.common import OBS_FEATURES


def test_each_month_learns_only_from_what_had_arrived(spark, tiny):
    rows = pd.read_parquet(f"{tiny}/observations.parquet").drop_duplicates().sort_values("ingested_at")
    final, columns, want = rows.groupby("row_id").tail(1), [*OBS_FEATURES, "y"], {}

    def usable(part):
        part = part[np.isfinite(part[columns].astype(float)).all(axis=1)]
        return np.column_stack((np.ones(len(part)), part[OBS_FEATURES].clip(-10, 10))), part["y"].to_numpy()
    for start in pd.date_range("2026-01-01", "2026-08-01", freq="MS"):
        seen, end = rows.copy(), start + pd.offsets.MonthBegin(1)
        times = {c: pd.to_datetime(rows[c], utc=True).dt.tz_localize(None) for c in ("observed_at", "ingested_at")}
        x, y = usable(seen[(times["observed_at"] < start) & (times["ingested_at"] < start)].groupby("row_id").tail(1))
        when = times["observed_at"].loc[final.index]
        tx, ty = usable(final[(when >= start) & (when < end)])
        if len(y) >= 30 and len(ty):
            w = np.ones(15)
            for _ in range(100):
                w = w - 0.1 * 2 / len(y) * x.T @ (x @ w - y)
            want[start.date()] = (len(y), len(ty), np.mean((tx @ w - ty) ** 2))
    got = {r["month"]: r for r in backtest.walk_forward(spark, tiny).collect()}
    assert want and got.keys() == want.keys()
    for month, (n_train, n_test, mse) in want.items():
        assert (got[month]["n_train"], got[month]["n_test"]) == (n_train, n_test)
        assert np.isclose(got[month]["mse"], mse, rtol=1e-6)
