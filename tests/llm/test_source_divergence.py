"""Differences between sources equal those of plain exact arithmetic over all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from podium.llm import source_divergence as module
from podium.llm.source_divergence import shares, source_divergence


def _plain(rows, least: int, top: int) -> list[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda letter: letter[0].lower(), term) for term in found]
        counts[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = []
    for lang, source in counts:
        kept = [term for term, n in documents[lang].items() if n >= least]
        groups = {other: group for (of, other), group in counts.items() if of == lang}
        groups[None] = sum(groups.values(), Counter())

        def share(group):
            size = sum(groups[group][term] for term in kept)
            return {term: 1 + 10**9 * (groups[group][term] + 2) // (size + 2 * len(kept)) for term in kept}

        differ = lambda p, q: (p - q) ** 2 // (p + q)
        own, whole = share(source), share(None)
        pairs = {other: sum(differ(own[term], q) for term, q in share(other).items()) for other in groups if other not in (None, source)}
        terms = {term: differ(own[term], whole[term]) for term in kept if groups[source][term] and own[term] > whole[term]}
        for part, values, most in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(values.items(), key=lambda pair: (-pair[1], pair[0].encode()))
            out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(ranked[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_cells", [4, 1 << 16])
def test_equals_plain_arithmetic(spark, monkeypatch, block_cells):
    monkeypatch.setattr(module, "BLOCK_CELLS", block_cells)
    draw = random.Random(1)
    terms = ["the", "The", "été", "ÉTÉ", "日本", "a", "zz", *(f"{x}{y}" for x in "abcdef" for y in "ghijkl")]
    # made-up texts; the languages differ in the number of sources, and one has no frequent term
    rows = [
        (" 1".join(draw.choices(terms, [1 / (i + 1) for i in range(len(terms))], k=draw.randrange(30))), draw.choice(["en", "en", "de", None]), draw.choice(["x", "y", "", None, "ß", "z9"]))
        for _ in range(300)
    ]
    rows += [("seldom", "fr", "x"), (None, "fr", "y"), ("", "it", "alone"), (" the" * 5, "en", "quiet"), ("7 7", "en", "mute")]
    found = source_divergence(spark.createDataFrame(rows, "text string, lang string, source string"), 3, 4)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == _plain(rows, 3, 4)


def test_documents(spark, tiny):
    rows = spark.read.parquet(f"{tiny}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, module.document_divergence(spark, tiny).collect())) == _plain(rows, 10, 10)


def test_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_shares_of_large_counts_are_exact():
    for count, size, n_terms in ((0, 0, 1), (10**13 + 7, 10**14, 10**9), (123_456_789_012, 170_000_000_000_001, 3)):
        assert shares(count, size, n_terms) == 1 + 10**9 * (count + 2) // (size + 2 * n_terms)
