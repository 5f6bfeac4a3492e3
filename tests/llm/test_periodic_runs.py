"""Periodic runs equal those found by trying every period at every place."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from podium.llm import words
from podium.llm.periodic_runs import find_runs, run_digests, without_runs


def _plain(text: list, shortest: int) -> list[tuple[int, int, int]]:
    """All runs, by comparing each word with the one ``period`` places on for every period."""
    found = {}
    for period in range(1, len(text) // 2 + 1):
        start = 0
        for i in range(len(text) - period + 1):
            if i == len(text) - period or text[i] != text[i + period]:
                if i - start >= period:
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((start, end - start, period) for (start, end), period in found.items() if end - start >= shortest)


def _made_up(draw: random.Random) -> list[int]:
    """Random words of a small vocabulary, nested repeats, and periodic pieces out of step."""
    kind, letters = draw.randrange(4), draw.randrange(1, 4)
    word = lambda n: [draw.randrange(letters) for _ in range(n)]
    if kind == 0:
        return word(draw.randrange(0, 300))
    if kind == 1:
        piece = word(draw.randrange(1, 90))
        return word(draw.randrange(20)) + (piece * 9)[: draw.randrange(len(piece), 6 * len(piece) + 1)] + word(draw.randrange(20))
    if kind == 2:
        piece = word(draw.randrange(1, 6))
        return [x for _ in range(draw.randrange(1, 7)) for x in (piece * 60)[draw.randrange(9) : draw.randrange(10, 120)]]
    text = word(3)
    while len(text) < 400:
        text += text[draw.randrange(len(text)) :] + word(draw.randrange(3))
    return text[: draw.randrange(400)]


def _found(texts: list[list[int]], shortest: int) -> list[list[tuple[int, int, int]]]:
    codes = words.mix(np.array([word for text in texts for word in text], np.uint64) + np.uint64(1 << 40))
    first = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)
    found = [[] for _ in texts]
    for document, *run in zip(*(column.tolist() for column in find_runs(codes, first, shortest)), strict=True):
        found[document].append(tuple(run))
    return found


@pytest.mark.parametrize("seed", range(8))
def test_all_runs_are_found(seed):
    draw = random.Random(seed)
    texts = [_made_up(draw) for _ in range(150)]
    for text, found in zip(texts, _found(texts, 2), strict=True):
        assert found == _plain(text, 2), text


def test_structured_words():
    thue_morse, fibonacci = [0], ([0], [0, 1])
    while len(thue_morse) < 1500:
        thue_morse += [1 - x for x in thue_morse]
    while len(fibonacci[1]) < 1500:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    # the last two texts have a run of every odd length around one place
    texts = [thue_morse, fibonacci[1], [0] * 700, [0, 1] * 150 + [0] + [0, 1] * 150, [0, 1, 2] * 90 + [1, 2] + [0, 1, 2] * 90]
    for text, found in zip(texts, _found(texts, 12), strict=True):
        assert found == _plain(text, 12)


def test_texts_and_digests(spark):
    repeated = "so it goes on\tand  " * 9 + "until the end"
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one  word\n"), (5, repeated), (5, repeated), (None, "é " * 20), (7, "a b " * 40_000 + "c")]
    found = without_runs(spark.createDataFrame([(*row, 0) for row in rows], "doc_id int, text string, runs int"))
    texts = {(row.doc_id, row.n_words): (row.text, [tuple(run) for run in row.runs]) for row in found.collect()}
    assert found.count() == len(rows)
    assert texts[1, 0] == texts[2, 0] == texts[3, 0] == ("", [])
    assert texts[4, 2] == ("one word", [])
    assert texts[5, 48] == ("so it goes on and until the end", [(0, 45, 5)])
    assert texts[None, 20] == ("é", [(0, 20, 1)])
    assert texts[7, 80_001] == ("a b c", [(0, 80_000, 2)])
    digests = {row.doc_id: row for row in run_digests(found).collect()}
    assert digests[5][1:6] == (1, 0, 45, 5, 9000)
    assert digests[4][1:6] == (0, None, None, None, None)


def test_documents_against_the_plain_search(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    texts = {row.doc_id: re.findall(r"[^\x20\x09-\x0D]+", row.text or "") for row in rows.collect()}
    for row in without_runs(rows).collect():
        text = texts[row.doc_id]
        runs = _plain(text, 12) if len(text) < 2000 else [tuple(run) for run in row.runs]
        assert [tuple(run) for run in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.text == " ".join(word for i, word in enumerate(text) if i not in dropped)
