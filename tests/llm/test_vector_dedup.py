from collections import Counter

import numpy as np

from rental_close.llm import vector_dedup


def expected(ids, vectors, threshold=0.95):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    low = ids.copy()
    while True:
        new = np.minimum(low, np.where(linked, low, 10**9).min(1))
        if (new == low).all():
            return {int(i): (int(n), int(c), bool(c == i)) for i, n, c in zip(ids, linked.sum(1), low, strict=True)}
        low = new


def vectors():
    chance = np.random.default_rng(2)
    base = chance.standard_normal((300, 24))
    near = np.repeat(base[:40], 8, 0) + chance.standard_normal((320, 24)) * 0.15
    return np.concatenate((base, near, base[:30], base[5:6].repeat(60, 0) * 2)).astype(np.float32)


def test_links_and_groups_equal_those_of_all_pairs(spark, monkeypatch):
    found = vectors()
    ids = np.random.default_rng(3).permutation(len(found)) + 10
    rows = spark.createDataFrame([(int(i), v.tolist(), 1) for i, v in zip(ids, found, strict=True)],
                                 "vec_id long, embedding array<float>, kept int")
    wanted = expected(ids, found.astype(float))
    for size in (20_000, 50):  # the small one deals cells into blocks
        monkeypatch.setattr(vector_dedup, "TASK_VECTORS", size)
        out = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"])
               for r in vector_dedup.near_duplicate_vectors(rows).collect()}
        assert out.keys() == wanted.keys()
        pairs = sum(n for n, _, _ in wanted.values())
        assert 0.99 * pairs <= sum(n for n, _, _ in out.values()) <= pairs
        assert np.mean([out[i][1:] == wanted[i][1:] for i in out]) >= 0.99
        grouped = Counter(component for _, component, _ in out.values())
        assert all((n > 0) == (grouped[component] > 1) for n, component, _ in out.values())


def test_links_at_the_threshold_count_for_both_vectors(spark):
    """Pairs made just above the threshold, in two sizes; a link that is found counts twice."""
    chance, rows = np.random.default_rng(6), []
    for size in (16, 24):
        one = chance.standard_normal((2000, size))
        one /= np.linalg.norm(one, axis=1)[:, None]
        aside = chance.standard_normal(one.shape)
        aside -= (aside * one).sum(1)[:, None] * one
        aside /= np.linalg.norm(aside, axis=1)[:, None]
        other = 0.951 * one + (1 - 0.951**2) ** 0.5 * aside
        for a, b in zip(one, other, strict=True):
            rows += [(len(rows) - 5, a.tolist()), (len(rows) - 4, b.tolist())]
    out = {r["vec_id"]: r for r in vector_dedup.near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    both = [(out[k]["n_links"] > 0, out[k + 1]["n_links"] > 0) for k in range(-5, len(rows) - 5, 2)]
    assert all(a == b for a, b in both) and np.mean(both) >= 0.99


def test_odd_vectors_link_with_nothing(spark):
    one, nan = [1.0, 0.0, 2.0], float("nan")
    rows = [(1, one), (2, one), (3, None), (4, []), (5, [0.0] * 3), (6, [1.0, None, 2.0]), (7, [1.0, nan, 2.0]),
            (8, [1.0, float("inf"), 2.0]), (9, [1.0, 0.0]), (10, [1e300, 0.0, 2e300]), (11, None)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    out = sorted(map(tuple, vector_dedup.near_duplicate_vectors(table).collect()))
    assert out == [(k, 2 if k in (1, 2, 10) else 0, 1 if k in (1, 2, 10) else k, k not in (2, 10)) for k in range(1, 12)]
    assert vector_dedup.near_duplicate_vectors(table.where("false")).count() == 0
    assert vector_dedup.near_duplicate_vectors(table.where("vec_id > 10")).collect()[0]["n_links"] == 0
