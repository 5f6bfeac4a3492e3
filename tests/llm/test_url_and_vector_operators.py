"""URL rules, and vector links against all pairs."""

import numpy as np

from podium.llm.url_filter import filter_urls
from podium.llm.vector_duplicates import vector_duplicates


def test_longest_rule_decides_and_models_decide_the_rest(spark):
    urls = [None, "", "no scheme", "http://A.Example.NET/en/x?y", "https://net/", "http://example.net", "http://b.org/fr/#z"]
    urls += [f"http://site{i}.org/fr/good{i}" for i in range(60)] + [f"http://shop{i}.net/bad{i}" for i in range(60)]
    urls += ["http://site9.info/fr/good7", "http://shop9.info/bad7"]
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(row.host, row.path, row.rule) for row in rows[:7]] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.net", "/en/x", "example.net/en/"),
        ("net", "/", "net/"), ("example.net", "", None), ("b.org", "/fr/", "org/fr/"),
    ]
    assert [row.verdict for row in rows[3:5]] == ["allow", "block"]
    assert [row.verdict for row in rows[-2:]] == ["allow", "block"]


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("podium.llm.vector_duplicates.PART_ROWS", 150)
    random = np.random.default_rng(1)
    centres = random.normal(size=(60, 16))
    vectors = centres[random.integers(0, 60, 600)] + random.normal(size=(600, 16)) * 0.25
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    rows += [(600 + i, rows[i][1], i % 2) for i in range(20)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows += [(700 + i, vector, 1) for i, vector in enumerate(odd)] + [(710, rows[0][1], None)]
    found = {row.vec_id: row for row in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].n_links == 0 and found[i].kept for i in (*range(700, 705), 710))
    every = np.array([row[1] for row in rows[:620]])
    every /= np.linalg.norm(every, axis=1, keepdims=True)
    labels = np.array([row[2] for row in rows[:620]])
    linked = (every @ every.T >= 0.93) & (labels[:, None] == labels)
    expected = linked.sum(axis=1) - 1
    got = np.array([found[row[0]].n_links for row in rows[:620]])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum() > 0


def test_links_of_a_dense_group_are_found_across_many_shards(spark, monkeypatch):
    monkeypatch.setattr("podium.llm.vector_duplicates.PART_ROWS", 50)
    random = np.random.default_rng(2)
    vectors = random.normal(size=(6000, 64))
    # a third of the rows are near copies of one vector, with a typical cosine of 0.95
    vectors[::3] = vectors[0] + random.normal(size=(2000, 64)) * 0.23 * np.linalg.norm(vectors[0]) / 8
    rows = [(i, vector.tolist(), 1) for i, vector in enumerate(vectors)]
    found = {row.vec_id: row.n_links for row in vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    got = np.array([found[i] for i in range(len(rows))])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum() > 0
