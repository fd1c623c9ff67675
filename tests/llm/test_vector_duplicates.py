"""Near-duplicate vectors against all pairs."""

from __future__ import annotations

import itertools

import numpy as np

from brewline.llm import vector_duplicates


def test_links_and_components_equal_all_pairs(spark, monkeypatch):
    draw, rows = np.random.default_rng(6), []
    for label in (0, 1):
        for _ in range(15):
            centre = draw.standard_normal(16)
            rows += [(len(rows) + k, (centre + 0.25 * draw.standard_normal(16)).tolist(), label) for k in range(6)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, rows[0][1], None), (n + 4, [None] * 16, 0),
             (n + 5, [1.0], 0), (n + 6, [], 0)]
    unit = np.stack([r[1] / np.linalg.norm(r[1]) for r in rows[:n]])
    links, root = [0] * len(rows), list(range(len(rows)))
    for a, b in itertools.combinations(range(n), 2):
        if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.93:
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for slice_rows in (1_000, 3):
        monkeypatch.setattr(vector_duplicates, "SLICE_ROWS", slice_rows)
        got = {r.vec_id: r for r in vector_duplicates.near_duplicates(df).collect()}
        assert [got[k].n_links for k in range(len(rows))] == links
        assert [got[k].component_id for k in range(len(rows))] == root
        assert all(got[k].kept == (root[k] == k) for k in got)
    assert vector_duplicates.near_duplicates(df.limit(0)).count() == 0
