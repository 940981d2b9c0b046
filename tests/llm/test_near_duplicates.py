"""Near-duplicate documents and vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from obralens.llm import embedding_neighbours, groups, simhash


def roots(n, close):
    """Smallest member of each one's group, by repeated union."""
    label = list(range(n))
    for _ in range(n):
        before = list(label)
        for i in range(n):
            label[i] = min(label[j] for j in range(n) if close(i, j))
        if label == before:
            return label


def test_groups_follow_chains_to_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, 40), (100, 90), (7, 7)] + [(1000 + i, 999) for i in range(50)]
    found = {r["node"]: r["root"] for r in groups.linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[i] == 5 for i in range(10, 41)) and found[100] == 90 and found[1020] == 999
    assert groups.linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_within_reach_all_meet_in_the_tree():
    rng = np.random.default_rng(4)
    base = rng.integers(0, 2**63, 3000).astype(np.uint64)
    near = base[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    points = np.concatenate([base, near])
    tree = simhash.VantageTree(points[::3], 2, 100)
    met = set()
    for _, at in tree.deal(points):
        present = set(at.tolist())
        met |= {i for i in range(300) if i in present and 3000 + i in present}
    assert len(tree.leaf_sizes) > 8 and met == set(range(300))


def test_components_equal_a_comparison_of_all_pairs(spark):
    words = [f"word{i}" for i in range(400)]
    rows = [(i, " ".join(words[i:i + 200]), "x") for i in range(0, 60, 7)]
    rows += [(100 + i, rows[1][1] + " end" * i, "x") for i in range(4)]
    rows += [(200, None, None), (201, "", None), (202, " \n", None), (203, "A b", None), (204, "a  B", None), (None, "a b", None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    prints = [simhash.fingerprint(t, 3) for _, t, _ in rows]
    ids = [i if i is not None else 10**6 for i, _, _ in rows]
    order = np.argsort(ids)
    label = roots(len(rows), lambda i, j: (prints[order[i]] ^ prints[order[j]]).bit_count() <= 2)
    expected = {rows[order[k]][0]: (f"{prints[order[k]]:016x}", ids[order[r]]) for k, r in enumerate(label)}
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in found} == expected


@pytest.mark.parametrize("window", [8, 512])
def test_vector_links_equal_a_comparison_of_all_pairs(spark, window):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 16))
    rows = [(int(i), (centres[i % 40] + rng.standard_normal(16) * (0.02 if i < 150 else 2)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[3][1]) for i in range(20)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] + [1.0] * 15), (404, []), (405, [1.0, 2.0])]
    found = {r["vec_id"]: r for r in embedding_neighbours.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), window=window).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    label = roots(len(rows), lambda i, j: close[i, j])
    assert [found[i]["n_links"] for i, _ in rows] == (close.sum(1) - 1).tolist()
    assert [found[i]["component_id"] for i, _ in rows] == [rows[r][0] for r in label]
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i and found[i]["kept"] for i, _ in odd)


def test_no_link_is_lost_in_a_crowd_that_holds_a_third_of_the_vectors(spark):
    rng = np.random.default_rng(8)
    n, d = 18000, 64
    x = rng.standard_normal((n, d))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[::3] = np.sqrt(0.9) * x[1] + np.sqrt(0.1) * x[::3]  # mean cosine 0.9
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(n), "embedding": list(x)}))
    found = embedding_neighbours.near_duplicate_vectors(table).toPandas().sort_values("vec_id")
    links, labels = np.zeros(n, np.int64), np.arange(n)
    for start in range(0, n, 2000):
        a, b = np.nonzero(x[start:start + 2000] @ x.T >= 0.95)
        links += np.bincount(a + start, minlength=n)
        labels = groups.merge_labels(labels, a + start, b)
    assert links.sum() - n > 200
    assert (found["n_links"].to_numpy() == links - 1).all() and (found["component_id"].to_numpy() == labels).all()
