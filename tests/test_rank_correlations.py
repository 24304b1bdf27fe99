"""Rank correlations of columns with ties and gaps."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from sitelens.plans.profile import rank_correlations


@pytest.fixture
def table():
    draw = random.Random(5)
    rows = [(int(draw.random() < 0.3), draw.randrange(9), draw.choice([None, 1.5, 2.5, 4.0]), draw.choice([None, draw.random()]), 7) for _ in range(300)]
    return pd.DataFrame(rows, columns=["s", "a", "b", "c", "same"])


def test_pairs_are_ranked_on_their_complete_rows(spark, table):
    frame = spark.createDataFrame([tuple(None if pd.isna(v) else v for v in row) for row in table.astype(object).to_numpy().tolist()],
                                  "s int, a long, b double, c double, same long")
    got = {(r.cohort, r.a, r.b): (r.n, r.r) for r in rank_correlations(frame, ["a", "b", "c", "same"]).collect()}
    assert len(got) == 3 * 6
    for (cohort, a, b), (n, r) in got.items():
        own = table if cohort == "all" else table[table.s == (cohort == "P")]
        ranks = own[[a, b]].dropna().astype(float).rank()
        assert n == len(ranks)
        assert r is None if "same" in (a, b) else r == pytest.approx(ranks[a].corr(ranks[b]), abs=1e-12)


def test_rows_are_not_shuffled_for_each_pair(spark, table):
    from sitelens.plans import profile

    frame = spark.createDataFrame([(1, 2, 3), (0, 5, 1), (0, 4, 4)], "s int, x long, y long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = profile.rank_correlations(frame, ["x", "y"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
