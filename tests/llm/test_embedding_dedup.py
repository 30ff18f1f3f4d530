"""Near-duplicate vectors against all cosines."""

import numpy as np
import pytest

from feedsmith.llm import embedding_dedup
from feedsmith.llm.embedding_dedup import near_duplicates

NAN, INFINITE = float("nan"), float("inf")


def brute_force(rows, least):
    usable = [
        (k, label, np.array(v) / np.linalg.norm(v)) for k, v, label in rows
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    ]
    links, component = {k: 0 for k, _, _ in rows}, {k: k for k, _, _ in rows}
    near = [(a[0], b[0]) for a in usable for b in usable if a[0] < b[0] and a[1] == b[1] and a[2] @ b[2] >= least]
    for a, b in near:
        links[a] += 1
        links[b] += 1
        low, high = sorted((component[a], component[b]))
        component = {k: low if c == high else c for k, c in component.items()}
    return {k: (links[k], component[k]) for k in links}


@pytest.mark.parametrize("block", [16, 512])
def test_same_links_as_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    random = np.random.default_rng(2)
    centres = random.standard_normal((12, 32))
    rows = [(k, (centres[k % 12] + 0.12 * random.standard_normal(32)).tolist(), k % 3) for k in range(240)]
    rows += [(k, random.standard_normal(32).tolist(), k % 3) for k in range(240, 400)]
    rows += [(k, rows[5][1], 2) for k in range(400, 440)]
    odd = [None, [], [0.0] * 32, [NAN] * 32, [INFINITE] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(440 + k, v, 1) for k, v in enumerate(odd * 2)] + [(460, rows[0][1], None), (461, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, size string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(table).collect()}
    singles = [(k, None if v is None else [None if x is None else float(np.float32(x)) for x in v], l) for k, v, l in rows]
    expected = brute_force(singles, 0.93)
    assert found.keys() == expected.keys()
    total = sum(links for links, _ in expected.values())
    assert 0.98 * total <= sum(links for links, _ in found.values()) <= total
    assert np.mean([found[k][1] == expected[k][1] for k in expected]) > 0.99


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
