"""Find passages of benchmark items in documents.

An item is cut into windows of consecutive words, and all windows of one length
are searched for at once by the Wu-Manber method, with words in place of
characters.  A table tells for each pair of words how far the end of the nearest
window can be from it, so most positions are jumped over.  Where the distance is
zero, the hash of the whole window picks the windows to compare with, and these
are compared word for word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import words
from podium.llm.storage import stored

#: Benchmark text searched for in one pass; a larger benchmark takes several.
BLOCK_BYTES = 16 << 20
_TABLE_BITS = 18
_SEGMENT = 256


def _pairs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Table slots of the block (two words, or one if windows have one) that ends at each word."""
    blocks = hashes.copy()
    if length > 1:
        blocks[1:] += words.mix(hashes[:-1])
    return (words.mix(blocks) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


class Search:
    """All windows of one length with their shift table."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length = length
        block = min(2, length)
        self.shift = np.full(1 << _TABLE_BITS, length - block + 1, np.int32)
        self.windows = defaultdict(list)
        for window, items in windows.items():
            text = np.frombuffer(b" ".join(window), np.uint8)
            hashes = words.split(text, np.array([0, len(text)]), words.NOT_ALPHANUMERIC).hash
            for i, slot in enumerate(_pairs(hashes, length)[block - 1 :]):
                self.shift[slot] = min(self.shift[slot], length - block - i)
            self.windows[int(words.runs(hashes, length)[0])].append((window, items))
        self.hashes = np.sort(np.array(list(self.windows), np.uint64))

    def find(self, data: np.ndarray, found: words.Words):
        """Yield (index of the first word, item ids) of every occurrence."""
        low = found.first[:-1] + self.length - 1
        counts = np.maximum(0, -((low - found.first[1:]) // _SEGMENT))
        # documents are cut into segments, and all of them are searched in step
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(low, counts) + within * _SEGMENT
        stop = np.minimum(at + _SEGMENT, np.repeat(found.first[1:], counts))
        slots, ends = _pairs(found.hash, self.length), []
        keep = at < stop
        at, stop = at[keep], stop[keep]
        while len(at):
            shift = self.shift[slots[at]]
            ends.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            keep = at < stop
            at, stop = at[keep], stop[keep]
        starts = np.concatenate(ends) - self.length + 1 if ends else np.zeros(0, np.int64)
        hashes = np.full(len(starts), self.length, np.uint64)
        for i in range(self.length):
            hashes = hashes * np.uint64(words._BASE) + found.hash[starts + i]
        hashes = words.mix(hashes)
        known = np.isin(hashes, self.hashes)
        for start, key in zip(starts[known].tolist(), hashes[known].tolist(), strict=True):
            window = tuple(data[found.start[i] : found.end[i]].tobytes() for i in range(start, start + self.length))
            for other, items in self.windows[key]:
                if window == other:
                    yield start, items


def searches(items: list[tuple[str, str | None]], length: int) -> list[Search]:
    """One search for each window length that (item id, text) rows need."""
    windows = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        data = words.lower(np.frombuffer((text or "").encode(), np.uint8))
        found = words.split(data, np.array([0, len(data)]), words.NOT_ALPHANUMERIC)
        parts = [data[a:b].tobytes() for a, b in zip(found.start, found.end, strict=True)]
        size = min(length, len(parts))
        for i in range(len(parts) - size + 1 if size else 0):
            windows[size][tuple(parts[i : i + size])].add(item)
    return [Search(size, found) for size, found in windows.items()]


def _scan(broadcast):
    def scan(batches):
        for text in words.texts(batches):
            data = words.lower(text.data)
            found = words.split(data, text.offsets, words.NOT_ALPHANUMERIC)
            n = len(text.offsets) - 1
            hit, items = np.zeros(len(found.hash), bool), [set() for _ in range(n)]
            for search in broadcast.value:
                for start, of in search.find(data, found):
                    hit[start : start + search.length] = True
                    items[int(np.searchsorted(found.first, start, "right")) - 1] |= of
            places = np.flatnonzero(hit)
            cuts = np.searchsorted(places, found.first)
            owner = np.repeat(found.first[:-1], np.diff(cuts))
            hits = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(places - owner, pa.int32()))
            digests = [hashlib.blake2b(text.data[a:b].tobytes(), digest_size=16).digest() for a, b in zip(text.offsets[:-1], text.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [text.rows.column(0), pa.array(digests, pa.binary()), pa.array(np.diff(found.first), pa.int64()), hits, pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                ["doc_id", "digest", "n_words", "hits", "items"],
            )

    return scan


def contamination(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Takes doc_id and text, and item_id and text.  Words are lower-cased runs of
    letters and digits; an item shorter than ``length`` words is one window.
    Returns one row for each row with doc_id, n_words, hits (places of the marked
    words) and items (ids of the items found, as sorted strings).  Null and empty
    texts have no words; items without words or id are never found.
    """
    spark = documents.sparkSession
    benchmark = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, passes = 1 + size // BLOCK_BYTES, []
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    for i in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        search = spark.sparkContext.broadcast(searches([tuple(row) for row in part.collect()], length))
        passes.append(
            documents.mapInArrow(_scan(search), "doc_id long, digest binary, n_words long, hits array<int>, items array<string>")
        )
    if blocks == 1:
        return passes[0].drop("digest")
    every = stored(passes[0])
    for found in passes[1:]:
        every = every.unionByName(stored(found))
    merged = every.groupBy("doc_id", "digest", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("rows"),
    )
    return merged.select("doc_id", "n_words", "hits", "items", F.explode(F.sequence(F.lit(1), "rows"))).drop("col")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and the items."""
    documents, benchmark = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contamination(documents, benchmark)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
