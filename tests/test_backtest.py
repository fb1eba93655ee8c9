"""The rank's backtest on small made-up tables."""

import random

import numpy as np
import pandas as pd
import pytest

from videorank.operators.backtest import spearman


@pytest.mark.parametrize("bands", [2, 200])
def test_rank_correlation_with_ties_equals_ranked_columns(spark, monkeypatch, bands):
    monkeypatch.setattr("videorank.operators.backtest.BANDS", bands)
    rng = random.Random(bands)
    rows = [(g, rng.choice([0, 0, rng.randrange(-50, 10**6)]), rng.choice([0, 0, rng.randrange(9)])) for g in "aaab" for _ in range(300)]
    rows += [("one", 1, 1), ("flat", 1, 5), ("flat", 2, 5), ("up", 1, 1), ("up", 2, 9)]
    found = {r["g"]: (r["rows"], r["correlation"]) for r in spearman(spark.createDataFrame(rows, "g string, x long, y long"), "g", "x", "y", ["none"]).collect()}
    for group, part in pd.DataFrame(rows, columns=["g", "x", "y"]).groupby("g"):
        count, correlation = found.pop(group)
        assert count == len(part)
        if part.x.nunique() > 1 and part.y.nunique() > 1:
            assert correlation == pytest.approx(np.corrcoef(part.x.rank(), part.y.rank())[0, 1], abs=1e-6)
        else:
            assert correlation is None
    assert found == {"none": (0, None)}


def test_rank_correlation_of_no_rows(spark):
    assert spearman(spark.createDataFrame([], "g string, x long, y long"), "g", "x", "y").count() == 0
