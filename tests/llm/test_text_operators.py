"""Operators on documents against plain versions that look at everything."""

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.llm.contamination import contamination
from podium.llm.mixture import mixture
from podium.llm.near_duplicates import near_duplicates
from podium.llm.quality import fit_grades, grade_documents
from podium.llm.repeated_passages import without_repeats
from podium.llm.secrets import KINDS, find_secrets, masked
from podium.llm.token_counts import file_blocks, token_counts

SPACED = r"[^\x20\x09-\x0D]+"
DOCUMENT = "doc_id long, text string, source string"


def made_up(spark):
    """Invented documents: copies, edited copies, shared passages, blanks, nulls and one long text."""
    base = [" ".join(f"w{i * j % 97}x{i}" for j in range(1, 60)) for i in range(1, 6)]
    texts = [None, "", " \t\n", "one", "One", *base, *base, base[0].replace("w3x1 ", ""), base[1] + " " + base[2]]
    texts += [f"start{i} {base[3]} end{i}" for i in range(8)] + ["again and " * 5000]
    return [(i, text, (None, "a", "b")[i % 3]) for i, text in enumerate(texts)]


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up(spark)
    sets = {}
    for i, text, _ in rows:
        found = re.findall(SPACED, (text or "").lower())
        size = min(3, len(found))
        sets[i] = {tuple(found[k : k + size]) for k in range(len(found) - size + 1)} if found else set()
    root = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENT), 3, 85).collect()
    assert {tuple(row) for row in found} == {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_near_duplicates_of_nothing_and_without_id(spark):
    assert near_duplicates(spark.createDataFrame([], DOCUMENT)).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b", None), (1, "a b", None)], DOCUMENT)).collect()
    assert sorted((row.doc_id or 0, row.kept) for row in rows) == [(0, True), (1, True)]


def test_repeated_passages_match_a_plain_scan(spark):
    rows, seen, expected = made_up(spark), set(), {}
    for i, text, _ in rows:
        found, hit = re.findall(SPACED, text or ""), set()
        for k in range(len(found) - 19):
            window = tuple(found[k : k + 20])
            hit |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        expected[i] = (len(found), len(hit), " ".join(x for k, x in enumerate(found) if k not in hit))
    found = without_repeats(spark.createDataFrame(rows, DOCUMENT)).collect()
    assert {row.doc_id: tuple(row)[1:] for row in found} == expected


def test_contamination_marks_whole_windows(spark):
    documents = [(1, "x A b, C d e! y", None), (2, "a b c d", None), (3, None, None), (4, "solo: a b", None)]
    items = [(7, "a b c d e"), (8, "Solo"), (9, None), (10, "b c d e"), (None, "y")]
    found = contamination(spark.createDataFrame(documents, DOCUMENT), spark.createDataFrame(items, "item_id long, text string"), 4)
    assert {row.doc_id: (row.n_words, row.hits, row["items"]) for row in found.collect()} == {
        1: (7, [1, 2, 3, 4, 5], ["10", "7"]), 2: (4, [0, 1, 2, 3], ["7"]), 3: (0, [], []), 4: (3, [0], ["8"]),
    }


def test_contamination_in_several_passes_agrees(spark, monkeypatch):
    rows = made_up(spark)
    documents = spark.createDataFrame(rows, DOCUMENT)
    items = spark.createDataFrame([(i, text) for i, text, _ in rows[5:9]], "item_id long, text string")
    once = sorted(map(str, contamination(documents, items).collect()))
    monkeypatch.setattr("podium.llm.contamination.BLOCK_BYTES", 600)
    assert sorted(map(str, contamination(documents, items).collect())) == once


def test_mixture_follows_targets(spark):
    rows = [(i, "w " * (i % 40), ("a", "b", None)[i * i % 3]) for i in range(3000)]
    found = mixture(spark.createDataFrame(rows, DOCUMENT)).select("doc_id", "size", "source_size", "target", "copies", "taken", "document.source")
    again = {tuple(row) for row in found.collect()}
    assert again == {tuple(row) for row in found.collect()} and len(again) == len(rows)
    taken, targets = Counter(), {}
    for _, size, source_size, target, copies, words, source in again:
        assert 0 <= copies <= 3 and words == copies * size and target <= 3 * source_size
        taken[source] += words
        targets[source] = target
    assert abs(sum(targets.values()) - sum(i % 40 for i in range(3000))) < 1e-6
    assert all(abs(taken[source] - target) <= 0.02 * target + 80 for source, target in targets.items())


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    key, random = "AKIA" + "Q7" * 8, "tR7kQ2mZ9xLw4VbN8sYc1Hd5"
    text = f"é Password = 'abc123' token:abc {key} {'0a1b' * 6} {random} {'x' * 30}"
    rows = find_secrets(spark.createDataFrame([(1, text, None), (2, None, None), (3, "", None)], DOCUMENT))
    rows = rows.withColumn("masked", masked(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert [(KINDS[x.kind], text[x.start : x.end]) for x in rows[0].spans] == [
        ("assign", "Password = 'abc123"), ("access", key), ("hex", "0a1b" * 6), ("entropy", random),
    ]
    assert rows[0].masked == f"é [SECRET]' token:abc [SECRET] [SECRET] [SECRET] {'x' * 30}"
    assert [(row.spans, row.masked) for row in rows[1:]] == [([], None), ([], "")]


def masked_texts(spark, texts):
    rows = find_secrets(spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], DOCUMENT))
    return [row.text for row in rows.orderBy("doc_id").select(masked(F.col("text"), F.col("spans")).alias("text")).collect()]


def test_random_letters_and_digits_are_secrets(spark):
    # All keys here are made up for the test.
    keys = ["qzjxwvkpmhtrbgydnfclsoeuqpwm", "QZJXWVKPMHTRBGYDNFCLSOEUQPWM", "qZjXwVkPmHtRbGyDnFcLsOeUQpWm", "8305917246603918275446172093"]
    words = ["internationalizations", "some-long-name/of-a-page-about-quick-foxes", "2024-01-31/2024-02-29"]
    assert masked_texts(spark, keys + words) == ["[SECRET]"] * 4 + words


def test_secrets_joined_to_known_forms_are_masked_whole(spark):
    # All credentials here are made up for the test.
    random = "tR7kQ2mZ9xLw4VbN8sYc1Hd5"
    texts = [f"a AKIA{'Q7' * 8}/{random} b", f"a {'0a1b' * 6}-{random} b", f"a {random}/{'0a1b' * 6} b"]
    assert masked_texts(spark, texts) == ["a [SECRET] b"] * 3


def test_placeholders_excuse_only_their_surroundings(spark):
    # The key is made up for the test, after the form of private keys in one line.
    key = "b3BlbnNzaC1rZXktdjEAAAAABG5vbmUAAAAEbm9uZQAAAAAAAAABAAAAMw" + "tR7kQ2mZ9xLw4VbN8sYc1Hd5" * 20
    ordinary = ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "my-EXAMPLE-key4you2use", "A" * 600]
    assert masked_texts(spark, [key, "A" * 300 + key, *ordinary]) == ["[SECRET]"] * 2 + ordinary


def test_quality_grades_unseen_documents(spark):
    # Invented texts: the grade decides which marker word occurs.
    text = lambda i: " ".join(f"w{i * k % 50}" for k in range(1, 30)) + (" vile", " spam", "")[i % 3]
    documents = spark.createDataFrame([(i, text(i), None) for i in range(1200)] + [(1200, None, None)], DOCUMENT)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(900)] + [(None, 1), (5000, None)], "doc_id long, grade int")
    graded = grade_documents(documents, fit_grades(documents, ratings, 3)).where("doc_id >= 900").collect()
    right = [round(row.expected_grade) == row.doc_id % 3 for row in graded if row.text]
    assert len(graded) == 301 and sum(right) > 0.95 * len(right)
    assert fit_grades(documents, ratings.limit(0), 3) is None


def test_token_counts_round_trip(spark):
    lengths = [0, 5, 1, 0, 17, 3, 40, 2]
    tokens = b"".join(b"\x01\x00" * n + b"\xff\xff" for n in lengths) + b"\x02\x00" * 4
    files = spark.createDataFrame([("a", tokens), ("b", b""), ("c", b"\xff\xff")], "path string, content binary")
    for size in (2, 6, 1 << 10):
        found = token_counts(file_blocks(files, size), 0xFFFF).orderBy("file", "document").collect()
        assert [(row.file, row.n_tokens) for row in found] == [("a", n) for n in [*lengths, 4]] + [("c", 0)]
