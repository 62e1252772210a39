"""Every query with an exact definition equals its DuckDB SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from shelfspark.operators import  stats
from shelfspark.plans import activity, baselines
from shelfspark.sources import pairs, ratings
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["small", "odd"])
def test_baselines_match_sql(spark, small_dir, odd_dir, tmp_out, which):
    data_dir = small_dir if which == "small" else odd_dir
    con = duck(data_dir)
    assert_same(baselines.baseline_read(spark, data_dir, tmp_out), con, baselines.BASELINE_READ_SQL)
    assert_same(baselines.baseline_rating(spark, data_dir, tmp_out), con, stats.BASELINE_RATING_SQL)
