import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.exact_neighbours import farthest_neighbour, nearest_by_product, reached


def _by_definition(rows, k):
    valid = [(n, key, v) for n, (key, v) in enumerate(rows) if key is not None and v is not None and None not in v]
    found = []
    for n, key, v in valid:
        if key % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), other, m) for m, other, w in valid if m != n)
            found += [(key, rank, other, -score) for rank, (score, other, _) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Small groups would otherwise all be merged into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _search(spark, rows, k, **settings):
    vectors = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, vector array<bigint>, score int").repartition(3)
    return nearest_by_product(vectors, F.col("vec_id") % 3 == 0, k, **settings)


def _clusters(draw, n, size, spread, largest):
    middles = [[draw.randint(-largest, largest) for _ in range(size)] for _ in range(6)]
    return [(key, [x + draw.randint(-spread, spread) for x in draw.choice(middles)]) for key in range(n)]


@pytest.mark.parametrize("spread, largest", [(0, 3), (2, 40), (50, 50), (9, 1 << 20), (9, 1 << 28)])
def test_neighbours_equal_all_pairs(spark, spread, largest):
    rows = _clusters(random.Random(largest), 300, 5, spread, largest)
    found = _search(spark, rows, 4, pivots=7, query_rows=9, data_rows=50)
    assert sorted(map(tuple, found.collect())) == _by_definition(rows, 4)


def test_odd_rows(spark):
    rows = [(0, [1, 2]), (3, [1, 2]), (3, [1, 2]), (1, [2]), (2, []), (6, None), (9, [None, 1]), (None, [9, 9]), (4, [0, -5, 7])]
    found = _search(spark, rows, 20)
    assert sorted(map(tuple, found.collect())) == _by_definition(rows, 20)
    assert _search(spark, rows[:1], 20).count() == 0
    assert _search(spark, [(1, None)], 20).count() == 0


def test_rows_out_of_reach_are_not_copied():
    # Queries within 1 of their pivot, with rows 2, 3 and 9 away from it: the second neighbour is at most 10 away.
    bound = farthest_neighbour(1.0, np.array([9.0, 2.0, 3.0]), 2)
    assert bound == 10 and farthest_neighbour(1.0, np.array([2.0]), 1) == math.inf
    # Rows near a pivot 100 away cannot be that close, nor can those far beyond it.
    least, most = reached(100.0, 1.0, bound)
    assert (least, most) == (89, 111)
