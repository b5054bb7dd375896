import math

import numpy as np
import pytest

from incident_analytics.llm.cover_tree import CoverTree, Links
from incident_analytics.llm.embedding_dedup import embedding_dedup_job, link_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vector):
    scaled = np.array(vector) / max(map(abs, vector))
    return scaled / np.linalg.norm(scaled)


def expected(rows):
    """Links and components from all pairs."""
    valid = [
        i
        for i, (_, v, label) in enumerate(rows)
        if label is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)
    ]
    links = {i: [] for i in range(len(rows))}
    for i in valid:
        for j in valid:
            a, b = rows[i], rows[j]
            if i != j and a[2] == b[2] and len(a[1]) == len(b[1]):
                if np.dot(unit(a[1]), unit(b[1])) >= 0.93:
                    links[i].append(j)
    out = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(links[todo.pop()]) - seen
            seen |= new
            todo += new
        component = min((rows[j][0] for j in seen if rows[j][0] is not None), default=None)
        out.append((vec_id, len(links[i]), component, vec_id == component))
    return sorted(out, key=str)


def made(n, spread, seed=3):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, 8))
    return (centres[random.integers(0, 6, n)] + spread * random.normal(size=(n, 8))).tolist()


@pytest.mark.parametrize("block_nodes", [4096, 40])
def test_odd_rows_match_all_pairs(spark, block_nodes):
    rows = [(1000 - i, v, i % 2) for i, v in enumerate(made(300, 0.3))]
    rows += [rows[5], rows[5], (None, rows[5][1], 1), (None, rows[7][1], None), (2, rows[9][1], None)]
    rows += [(3, None, 1), (4, [], 1), (5, [0.0] * 8, 1), (6, [float("nan")] * 8, 1), (7, [None, 1.0], 1)]
    rows += [(8, [1.0, 2.0], 1), (9, [1e300, 2e300], 1), (10, [1e-300, 2e-300], 1), (11, [float("inf")] * 8, 1)]
    rows += [(1000, [1.0, 2.0], 0), (12, [1.0, 2.1], 0)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS node", "'x' AS digest")
    found = link_vectors(table, block_nodes=block_nodes)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stored_vectors_match_all_pairs(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    got = sorted(map(tuple, embedding_dedup_job(spark, small_dir).collect()), key=str)
    assert got == expected(list(map(tuple, table.collect())))


@pytest.mark.parametrize("spread", [0.01, 0.1, 0.4, 2])
def test_traversal_counts_every_link(spread):
    vectors = np.array(made(900, spread))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    copies = np.arange(900) % 3 + 1
    linked = vectors @ vectors.T >= 0.93
    np.fill_diagonal(linked, False)
    one, two = CoverTree(vectors, np.arange(400)), CoverTree(vectors, np.arange(400, 900))
    found = Links(vectors, copies, 0.93)
    for a, b in ((one, one), (two, two), (one, two)):
        found.between(a, b)
    assert (found.counts == linked @ copies).all()
    rows, columns = np.nonzero(linked)
    assert (found.label[rows] == found.label[columns]).all()
    assert all(linked[i].any() for i in np.flatnonzero(np.bincount(found.label)[found.label] > 1))
