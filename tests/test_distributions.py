"""Distances and medians against plain Python."""

import random

from pyspark.sql import functions as F

from welltrace.operators.distributions import compare_distributions

INF = float("inf")


def plain(left, right):
    def median(side):
        return next((v for v in sorted(side) if 2 * sum(x <= v for x in side) >= len(side)), None)

    gaps = [abs(sum(x <= v for x in left) / len(left) - sum(x <= v for x in right) / len(right)) for v in {*left, *right}] if left and right else [None]
    return len(left), len(right), median(left), median(right), max(gaps)


def test_distances_and_medians_equal_plain_python(spark):
    rng = random.Random(3)
    sides = {"apart": ([1.0, 2.0], [3.0, INF]), "same": ([-0.0, 5.0, 5.0], [5.0, 0.0, 5.0]), "one side": ([], [2.0, 1.0, 1.0]),
             "ties": tuple([rng.choice([-INF, 0.0, 1.5, 2.5, INF]) for _ in range(n)] for n in (70, 41)),
             "many": tuple([rng.gauss(m, 1) for _ in range(400)] for m in (0, 0.4))}
    rows = [(key, value, is_left) for key, both in sides.items() for values, is_left in zip(both, (True, False)) for value in values]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, ("ties", None, True)], "key string, value double, is_left boolean").repartition(5)
    found = {r.key: tuple(r)[1:] for r in compare_distributions(table, "key", "value", F.col("is_left")).collect()}
    assert found.keys() == sides.keys()
    for key, (left, right) in sides.items():
        *counts, distance = plain(left, right)
        assert list(found[key][:4]) == counts and (distance is None and found[key][4] is None or abs(found[key][4] - distance) < 1e-12), key
    assert str(found["same"][2]) == "5.0" and found["same"][4] == 0 and found["apart"][4] == 1
    assert compare_distributions(table.where("false"), "key", "value", F.col("is_left")).count() == 0
