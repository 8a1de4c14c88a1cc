"""Hard negatives against all products, on vectors made up here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from landfall.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, part int, block int, size string"


def expected(rows, positives=5, negatives=10):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[2])]
    values = {r[0]: np.floor(256 * np.array(r[2], np.float32).astype(float)) for r in rows}
    label, out = {r[0]: r[1] for r in rows}, []
    for anchor in (i for i in label if i % 10 == 0):
        scores = {i: int(values[i] @ values[anchor]) for i in label if i != anchor and len(values[i]) == len(values[anchor])}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in order if label[i] == label[anchor]][:positives]:
            fits = [i for i in order if label[i] != label[anchor] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            out += [(anchor, p, rank + 1, n, scores[p], scores[n]) for rank, n in enumerate(fits[:negatives])]
    return sorted(out)


@pytest.mark.parametrize("block_rows,group_numbers", [(16, 40), (1024, 1 << 19)])
def test_against_all_products(spark, monkeypatch, block_rows, group_numbers):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "GROUP_NUMBERS", group_numbers)
    random = np.random.default_rng(4)
    rows = [(int(i), int(random.integers(3)), [float(x) for x in random.normal(size=4)], 1, 2, "x") for i in range(300)]
    # A frequent vector, other sizes, and rows that take no part.
    rows += [(2**60 + i, 1, [0.5, 0.5, 0.5, 0.5], 1, 2, "x") for i in range(100)]
    rows += [(1000, 1, [0.1, 0.2], 1, 2, "x"), (1001, 1, [0.3, 0.1], 1, 2, "x"), (1002, 2, [0.1, 0.1], 1, 2, "x"),
             (1010, None, [1.0] * 4, 1, 2, "x"), (1020, 1, None, 1, 2, "x"), (1030, 1, [1.0, None, 1.0, 1.0], 1, 2, "x"),
             (1040, 1, [1.0, float("nan"), 1.0, 1.0], 1, 2, "x"), (1050, 1, [float("inf")] * 4, 1, 2, "x"), (1060, 1, [], 1, 2, "x")]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows)


def test_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hard_negatives.hilbert_keys(cells)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
