"""Audit how far the sources of each language differ in the words they use.

Counts of a language's terms lie at the leaves of one binary tree for each source.
Equal subtrees are one node, so the long tail of terms that a source lacks or has
once costs little.  Two sources are compared by walking down both trees at the same
time: equal pairs of nodes are kept once, with the number of places where they occur,
and each pair of counts at the leaves is priced once.  The terms are dealt to blocks
of bounded size, each with trees of its own, whose prices add up.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm import words
from podium.llm.storage import stored

#: Bytes between terms of lower-cased text: all ASCII but a-z.
NOT_LETTERS = words.NOT_ALPHANUMERIC.copy()
NOT_LETTERS[0x30:0x3A] = True
#: Counts of one (source, term) each that a block holds on average.
BLOCK_CELLS = 1 << 16
TEXT_BYTES = 1 << 22
_CELLS = "lang string, source string, term string, documents long, n long"
_FOUND = "lang string, part string, source string, item string, value long"


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The parts data[start:end] as strings."""
    offsets = np.concatenate([[0], np.cumsum(end - start)])
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.Array.from_buffers(pa.large_string(), len(start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]).cast(pa.string())


def _count_terms(batches):
    """Documents and occurrences of each term in each source, and a row with an empty term for the source itself."""
    for text in words.texts(batches, limit=TEXT_BYTES):
        data = words.lower(text.data)
        found = words.split(data, text.offsets, NOT_LETTERS)
        numbers: dict[tuple, int] = {}
        groups = zip(*(text.rows.column(i).to_pylist() for i in (0, 1)), strict=True)
        group = np.array([numbers.setdefault(pair, len(numbers)) for pair in groups], np.int64)
        document = np.repeat(np.arange(len(group)), np.diff(found.first))
        key = found.hash ^ words.mix(group.astype(np.uint64))[document]
        order = np.argsort(key, kind="stable")
        key, document = key[order], document[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        other = new.copy()
        other[1:] |= document[1:] != document[:-1]
        at = np.flatnonzero(new)
        owner = pa.array(np.concatenate([np.arange(len(numbers)), group[document[at]]]))
        none, total = np.zeros(len(numbers), np.int64), np.append(at, len(key))
        columns = [pa.array(side, pa.string()).take(owner) for side in zip(*numbers, strict=True)]
        terms = _strings(data, found.start[order[at]], found.end[order[at]])
        columns.append(pa.concat_arrays([pa.array([""] * len(numbers), pa.string()), terms]))
        columns += [pa.array(np.concatenate([none, np.diff(sums)])) for sums in (np.append(0, np.cumsum(other))[total], total)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "documents", "n"])


def shares(count: np.ndarray, size, n_terms) -> np.ndarray:
    """1 + floor(10**9 * (count + 2) / (size + 2 * n_terms)), exact for sizes below 2 * 10**14."""
    whole, rest = np.divmod((np.asarray(count, np.int64) + 2) * 31_250, size + 2 * n_terms)
    return 1 + whole * 32_000 + rest * 32_000 // (size + 2 * n_terms)


class _Trees(NamedTuple):
    """Trees that share their nodes; node 0 of each level stands for zeros only."""

    root: np.ndarray
    #: Left and right node below each node, for each level from the roots down.
    below: list[tuple[np.ndarray, np.ndarray]]
    counts: np.ndarray


def _grow(tree: np.ndarray, place: np.ndarray, count: np.ndarray, n_trees: int, depth: int) -> tuple[_Trees, np.ndarray]:
    """Trees over counts that aren't 0, given in order of tree and place; also the leaf of each count."""
    counts, leaf = np.unique(np.append(0, count), return_inverse=True)
    node, below = leaf[1:], []
    for _ in range(depth):
        new = np.ones(len(tree), bool)
        new[1:] = (tree[1:] != tree[:-1]) | (place[1:] >> 1 != place[:-1] >> 1)
        parent = np.cumsum(new) - 1
        pair = np.zeros((2, int(new.sum()) + 1), np.int64)  # the last is the empty node
        pair[place & 1, parent] = node
        width = int(pair.max()) + 1
        pairs, node = np.unique(pair[0] * width + pair[1], return_inverse=True)
        below.append((pairs // width, pairs % width))
        tree, place, node = tree[new], place[new] >> 1, node[:-1]
    root = np.zeros(n_trees, np.int64)
    root[tree] = node
    return _Trees(root, below[::-1], counts), leaf[1:]


def _walk(trees: _Trees, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of leaves of one tree and each of the others: number of the other, both leaves, and how often they pair."""
    other, times = np.arange(len(others)), np.ones(len(others), np.int64)
    a, b = np.full(len(others), trees.root[one]), trees.root[others]
    for left, right in trees.below:
        a, b = (np.concatenate([left[node], right[node]]) for node in (a, b))
        other, times = np.tile(other, 2), np.tile(times, 2)
        order = np.lexsort((b, a, other))
        other, a, b, times = other[order], a[order], b[order], times[order]
        new = np.ones(len(order), bool)
        new[1:] = (other[1:] != other[:-1]) | (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        at = np.flatnonzero(new)
        other, a, b, times = other[at], a[at], b[at], np.add.reduceat(times, at)
    return other, a, b, times


def _compare(top: int):
    """Differences of all pairs of sources, and the ``top`` terms of each source, over one block of terms."""

    def compare(cells: pa.Table, groups: pa.Table) -> pa.Table:
        # the last tree is that of the whole language
        groups = groups.sort_by("source")
        sources, n, n_terms = groups["source"].combine_chunks(), groups.num_rows, groups["n_terms"][0].as_py()
        sizes = np.append(groups["size"].to_numpy(), groups["lang_size"][0].as_py())
        rows = []
        terms = cells.select(["term", "total"]).group_by(["term", "total"]).aggregate([]).sort_by([("total", "descending"), ("term", "ascending")])
        place = pc.index_in(cells["term"], terms["term"]).to_numpy()
        tree = pc.index_in(cells["source"], sources).to_numpy()
        count, total = cells["n"].to_numpy(), terms["total"].to_numpy()
        order = np.lexsort((place, tree))
        tree, place, count = tree[order].astype(np.int64), place[order].astype(np.int64), count[order]
        depth = max(0, len(total) - 1).bit_length()
        every = np.arange(len(total))
        trees, leaf = _grow(np.append(tree, np.full(len(total), n)), np.append(place, every), np.append(count, total), n + 1, depth)
        spare = (1 << depth) - len(total)
        first = np.searchsorted(tree, np.arange(n + 1))
        for one in range(n):
            others = np.arange(one + 1, n + 1)
            other, a, b, times = _walk(trees, one, others)
            p = shares(trees.counts[a], sizes[one], max(n_terms, 1))
            q = shares(trees.counts[b], sizes[others[other]], max(n_terms, 1))
            price = (p - q) ** 2 // (p + q)
            times = times - spare * ((a == 0) & (b == 0))  # leaves without a term
            sums = np.zeros(len(others), np.int64)
            np.add.at(sums, other, price * times)
            rows += [("pair", one, sources[int(i)].as_py(), int(value)) for i, value in zip(others[:-1], sums[:-1], strict=True)]

            # the terms at the leaves that pair with the language's own
            own = slice(first[one], first[one + 1])
            whole = other == len(others) - 1
            known = a[whole] * len(trees.counts) + b[whole]
            at = np.searchsorted(known, leaf[own] * len(trees.counts) + leaf[len(tree) :][place[own]])
            more, value = (p > q)[whole][at], price[whole][at]
            found = pa.table({"term": terms["term"].take(pa.array(place[own][more])), "value": value[more]})
            found = found.sort_by([("value", "descending"), ("term", "ascending")]).slice(0, top)
            rows += [("term", one, *pair) for pair in zip(*found.to_pydict().values(), strict=True)]
        part, one, item, value = zip(*rows, strict=True) if rows else ((),) * 4
        source = sources.take(pa.array(one, pa.int64()))
        lang = pa.array([groups["lang"][0].as_py()] * len(rows), pa.string())
        return pa.table({"lang": lang, "part": pa.array(part, pa.string()), "source": source, "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})

    return compare


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of all sources within each language.

    Takes text, lang and source; null counts as empty.  Terms are runs of letters, A-Z
    lower-cased; a language keeps those in ``least_documents`` of its documents.  A
    source, or the whole language, gives each of them a smoothed share, see
    :func:`shares`.  Two shares p and q differ by floor((p - q)**2 / (p + q)).

    Returns lang, source, part, item, value and rank.  Part ``pair`` has a row for each
    other source of the language, with the sum of differences over all terms.  Part
    ``term`` has the ``top`` terms that the source uses more than its language, by
    difference.  Equal values rank by item.  The pairs grow with the square of the
    sources of a language, and so does the result.
    """
    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = texts.mapInArrow(_count_terms, _CELLS).groupBy("lang", "source", "term")
    cells = stored(counted.agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")))
    terms = cells.where("term <> ''").groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"))
    terms = terms.where(F.col("documents") >= least_documents).drop("documents")
    kept = stored(cells.drop("documents").join(terms, ["lang", "term"]))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("cells"))
    groups = cells.where("term = ''").select("lang", "source").join(sizes, ["lang", "source"], "left").na.fill(0)
    langs = groups.groupBy("lang").agg(F.sum("size").alias("lang_size"), F.expr(f"1 + sum(cells) div {BLOCK_CELLS}").alias("blocks"))
    # one small row a language, written so that its size is known when the joins are planned
    langs = stored(langs.join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left").na.fill(0))

    dealt = kept.join(langs.select("lang", "blocks"), "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).drop("blocks")
    spread = groups.drop("cells").join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = dealt.groupBy("lang", "block").cogroup(spread.groupBy("lang", "block")).applyInArrow(_compare(top), _FOUND)
    summed = found.groupBy("lang", "part", "source", "item").agg(F.sum("value").alias("value"))
    # a pair counts for both of its sources
    sides = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    sides = F.when(F.col("part") == "pair", sides).otherwise(F.slice(sides, 1, 1))
    ranked = summed.select("lang", "part", "value", F.inline(sides))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = ranked.select("lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank"))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
