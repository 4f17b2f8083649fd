"""Jobs against DuckDB SQL that computes the same results from the same tables."""

from __future__ import annotations

import math

import pytest

from tabml.plans import (linear_jobs
                         )
from tests.duck import assert_matches


LEAST_SQUARES = [
    ("linreg_job", linear_jobs.linreg_job, linear_jobs.LINREG_COEFFICIENTS_SQL),
    ("linear_penalty", linear_jobs.linear_penalty, linear_jobs.ELASTIC_NET_COEFFICIENTS_SQL),
    ("linear_rate_schedule", linear_jobs.linear_rate_schedule, linear_jobs.RATE_SCHEDULE_COEFFICIENTS_SQL),
    ("per_source_linreg", linear_jobs.per_source_linreg, linear_jobs.PER_SOURCE_COEFFICIENTS_SQL),
    ("kfold_linreg_cv", linear_jobs.kfold_linreg_cv, linear_jobs.FOLD_ERRORS_SQL),
]


@pytest.mark.parametrize("name,job,sql", LEAST_SQUARES, ids=[c[0] for c in LEAST_SQUARES])
def test_least_squares_jobs_match_duckdb_sql_with_finite_weights(spark, small, name, job, sql):
    df = job(spark, small)
    assert_matches(df, sql, small)
    numbers = [v for r in df.collect() for v in r if isinstance(v, float)]
    assert numbers and all(math.isfinite(v) for v in numbers)
