import numpy as np
import pytest

from obsflow.llm import jobs, neighbours

SCHEMA = "vec_id long, embedding array<float>, id int"


def exact_neighbours(rows, at, k):
    """Ids and scores of the ``k`` largest inner products with row ``at``, from all rows."""
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(np.float64)
    score = np.einsum("ij,j->i", matrix, matrix[at])
    score[at] = -np.inf
    order = np.lexsort((ids, -score))[:k]
    return [(int(ids[j]), score[j]) for j in order if j != at]


def found_neighbours(found):
    by_query = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        by_query.setdefault(r["query"], []).append((r["id"], r["score"]))
        assert r["rank"] == len(by_query[r["query"]])
    return by_query


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 24))
    spread = [centres[k % 30] * rng.uniform(0.5, 2) + rng.normal(size=24) * 0.4 for k in range(2400)]
    copies = [centres[0]] * 900  # equal vectors, many more than are asked for
    return [(int(i), [float(x) for x in v]) for i, v in zip(rng.permutation(5000), spread + copies)]


def test_most_neighbours_are_found(spark, rows, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_VECTORS", 300)  # several groups, and lists cut in two
    monkeypatch.setattr(neighbours, "GROUP_QUERIES", 50)
    odd = [(-1, None), (-2, [0.0] * 24), (-3, [1.0] * 23 + [None]), (-4, [float("nan")] * 24), (-5, [float("inf")] * 24),
           (-6, [1.0]), (-7, []), (None, [1.0] * 24)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], SCHEMA)
    queries = table.where("vec_id % 7 = 0 or vec_id < 0 or vec_id is null")
    got = found_neighbours(neighbours.nearest(table, queries.union(queries), k=10))
    places = [k for k, r in enumerate(rows) if r[0] % 7 == 0]
    assert set(got) == {rows[k][0] for k in places}
    hits = 0
    for k in places:
        want, found = exact_neighbours(rows, k, 10), got[rows[k][0]]
        assert len(found) == 10 and rows[k][0] not in dict(found)
        score = dict(exact_neighbours(rows, k, len(rows)))
        assert all(s == pytest.approx(score[i], abs=1e-12) for i, s in found)
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        hits += len(dict(want).keys() & dict(found).keys())
    assert hits >= 0.9 * 10 * len(places)


def test_small_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    few = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0)], SCHEMA)
    assert neighbours.nearest(empty, empty).count() == neighbours.nearest(few, empty).count() == 0
    assert neighbours.nearest(few.where("vec_id = 1"), few.where("vec_id = 1")).count() == 0
    assert found_neighbours(neighbours.nearest(few, few, recall=1.0)) == {
        1: [(2, 1.0), (3, 0.0)], 2: [(1, 1.0), (3, 0.0)], 3: [(1, 0.0), (2, 0.0)]}


def test_neighbours_of_embeddings(spark, sf01):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf01}/embeddings.parquet").select("vec_id", "embedding")
            .where("embedding is not null").collect()]
    found = {}
    for r in jobs.nearest_vectors(spark, sf01).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    places = [k for k, r in enumerate(rows) if r[0] % 20 == 0]
    assert set(found) == {rows[k][0] for k in places}
    assert sum(len(found[rows[k][0]] & dict(exact_neighbours(rows, k, 20)).keys()) for k in places) >= 0.9 * 20 * len(places)
