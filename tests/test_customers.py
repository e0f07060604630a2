"""Customer analysis on small made-up tables: ties between scores, and baskets paired in parts."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from keyflow.plans.customers import pairs_in_baskets, scores


def test_equal_values_score_alike(spark):
    df = spark.createDataFrame([(10,), (20,), (20,), (40,)], "points long")
    assert sorted(tuple(r) for r in scores(df, {"score": F.col("points")}).collect()) == [(10, 1), (20, 2), (20, 2), (40, 4)]
    assert scores(df.where("points > 99"), {"score": F.col("points")}).collect() == []


@pytest.mark.parametrize("most", [2, 1000])
def test_large_baskets_lose_no_pair(spark, most):
    baskets = {1: "abcdefg", 2: "ab", 3: "a", 4: "zy", 5: "gfa"}
    items = spark.createDataFrame([(b, i) for b, held in baskets.items() for i in held], "basket int, item string")
    both = Counter(pair for held in baskets.values() for pair in combinations(sorted(held), 2))
    single = Counter(i for held in baskets.values() for i in held)
    expected = sorted((a, b, n, single[a], single[b], n * 5 / (single[a] * single[b])) for (a, b), n in both.items())
    assert sorted(tuple(r) for r in pairs_in_baskets(items, ["basket"], "item", most).collect()) == expected
