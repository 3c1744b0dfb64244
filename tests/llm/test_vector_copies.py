"""Linked embeddings against a comparison of all pairs; vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from siteledger.llm import vector_copies


def expected(vectors, threshold=0.9):
    good = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i, _ in vectors}
    for i, v in good.items():
        for j, w in good.items():
            if i < j and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= threshold:
                links[i].add(j)
                links[j].add(i)
    component = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            if component.setdefault(node := todo.pop(), i) == i:
                todo += [j for j in links[node] if j not in component]
    return {i: (len(links[i]), component[i]) for i in links}


@pytest.mark.parametrize("tile", [16_384, 20])
def test_links_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vector_copies, "TILE", tile)
    monkeypatch.setattr(vector_copies, "BLOCK", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [c + rng.normal(size=6) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.35, 0.4) for _ in range(3)]
    vectors = [[float(np.float32(x)) for x in r] for r in rows]
    vectors += [vectors[5]] * 30 + [[x * 4 for x in vectors[7]], None, [], [0.0] * 6, [1.0, None, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [1.0] * 5]
    vectors += [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0]]
    order = rng.permutation(len(vectors))
    table = [(int(n), vectors[i]) for n, i in enumerate(order)]
    df = spark.createDataFrame([(*r, "x") for r in table], "vec_id long, embedding array<float>, node string")
    found = vector_copies.vector_copies(df).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == expected(table)


def test_empty_tables_and_vectors_without_links(spark):
    df = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<double>")
    assert {tuple(r) for r in vector_copies.vector_copies(df).collect()} == {(1, 0, 1), (2, 0, 2)}
    assert vector_copies.vector_copies(df.limit(0)).collect() == []
