"""Near-duplicate documents by a Hamming join of MinHash signatures.

Every document gets a signature of 40 symbols, each the 16-bit rest of one
minimum over its shingles.  The signature is cut into 8 chunks of 5 symbols.  By
the pigeonhole principle two signatures that differ in at most 15 symbols agree
in some chunk but for one symbol, so each chunk is written five times, each time
with another symbol left out, and equal remainders meet in a join.  All pairs
within that distance are found; at a similarity of 0.8 the chance to miss a pair
is about 1 in 40,000, at 0.85 below 1 in a million.  Found pairs are confirmed on
the full shingle sets.

Copies (equal shingle sets) count once.  Members of a bucket are first compared
with one member only.  Afterwards only pairs are left that lie in different
components.  Of these, most are ruled out by counts.  Shingles that no other
document in question has cannot be shared.  Two documents that were compared with
the same centre share no more of it than the one that has less of it, and what
they share beyond it is found by a join on the few shingles the centre lacks.  So
a large group of near copies never expands into all of its pairs, and no pair
that could be similar enough is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import words
from podium.llm.graph import components
from podium.llm.storage import stored

CHUNKS, WIDTH, ERRORS = 8, 5, 1
_SEEDS = words.mix(np.arange(1, CHUNKS * WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(text: words.Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each document; fewer words make one shingle."""
    data = words.lower(text.data)
    found = words.split(data, text.offsets, words.WHITE_SPACE)
    shingles = words.runs(found.hash, size)
    for low, high in zip(found.first[:-1], found.first[1:], strict=True):
        if high - low >= size:
            yield np.unique(shingles[low : high - size + 1])
        else:
            yield words.runs(found.hash[low:high], high - low) if high > low else shingles[:0]


def _signature(shingles: np.ndarray) -> bytes:
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1 << 15):
        np.minimum(least, (shingles[i : i + (1 << 15)] * _SEEDS[:, None]).min(axis=1), out=least)
    return (words.mix(least) >> np.uint64(48)).astype(np.uint16).tobytes()


def _sign(size: int):
    def sign(batches):
        for text in words.texts(batches):
            counts, digests, signatures = [], [], []
            for found in shingle_sets(text, size):
                counts.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                signatures.append(_signature(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [text.rows.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"],
            )

    return sign


def _chunk_keys(batches):
    """One row for each chunk and each choice of symbols left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        symbols = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16)
        symbols = symbols.reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
        keys = []
        for variant, left_out in enumerate(combinations(range(WIDTH), ERRORS)):
            key = np.zeros(symbols.shape[:2], np.uint64)
            for i in sorted(set(range(WIDTH)) - set(left_out)):
                key = (key << np.uint64(16)) | symbols[:, :, i]
            places = np.arange(CHUNKS, dtype=np.uint64) + np.uint64(1 + variant * CHUNKS)
            keys.append(words.mix(words.mix(key) + places))
        keys = np.concatenate(keys, axis=1)
        ids = np.repeat(batch.column(0).to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], ["key", "doc"])


def _exploded(size: int):
    def exploded(batches):
        for text in words.texts(batches):
            sets = list(shingle_sets(text, size))
            ids = np.repeat(text.rows.column(0).to_numpy(), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), pa.array(ids)], ["shingle", "doc"])

    return exploded


def _compare(size: int, percent: int):
    def compare(batches):
        for batch in batches:
            # joined rows come sorted by b, so the set of a common b is made once
            last, last_set = None, None
            shared, linked, extra = [], [], []
            ids = batch.column(1).to_pylist()
            firsts = (s for text in words.texts([batch], "text_a") for s in shingle_sets(text, size))
            for row, one in enumerate(firsts):
                if ids[row] != last:
                    (text,) = words.texts([batch.slice(row, 1)], "text_b")
                    last, (last_set,) = ids[row], shingle_sets(text, size)
                beyond = np.setdiff1d(one, last_set, assume_unique=True)
                shared.append(len(one) - len(beyond))
                linked.append(100 * shared[-1] >= percent * (len(beyond) + len(last_set)))
                extra.append(beyond.view(np.int64))
            columns = [pa.array(shared, pa.int64()), pa.array(linked, pa.bool_()), pa.array(extra, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["a", "b", "shared", "linked", "extra"])

    return compare


def _compared(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) with the shingles they share, whether that links them, and those that only a has."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    joined = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_compare(size, percent), "a long, b long, shared long, linked boolean, extra array<long>")


def _apart(left: DataFrame, keys: list[str], percent: int, most: Column) -> DataFrame:
    """Pairs that meet in ``keys``, lie in different parts and may share ``most`` shingles."""
    right = left.select(*(F.col(c).alias(f"{c}_b") for c in left.columns))
    meet = F.lit(True)
    for key in keys:
        meet &= F.col(key) == F.col(f"{key}_b")
    alike = 100 * most >= percent * (F.col("size") + F.col("size_b") - most)
    pairs = left.join(right, meet & (F.col("part") < F.col("part_b")) & alike)
    return pairs.select(F.greatest("doc", "doc_b").alias("a"), F.least("doc", "doc_b").alias("b"))


def near_duplicates(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes doc_id and text, other columns are ignored.  Returns one row for each
    row with doc_id, n_shingles, component_id (the smallest doc_id that links
    reach) and kept (whether the row is that one).  Words are lower-cased and
    split at white space; a document with fewer words than a shingle has its
    whole word sequence as the only one.  A null or blank text has no shingles
    and is linked with nothing, like a row without doc_id; rows with one doc_id
    and text are kept together.  An empty table gives no rows.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = stored(
        documents.mapInArrow(_sign(shingle), "doc_id long, n_shingles long, digest binary, signature binary")
    )
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    copies = stored(filled.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.min("n_shingles").alias("size"), F.min("signature").alias("signature")))
    keys = copies.select("doc", "signature").mapInArrow(_chunk_keys, "key long, doc long")
    meeting = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    shared = stored(keys.join(meeting, "key"))
    texts = stored(documents.join(shared.select(F.col("doc").alias("doc_id")).distinct(), "doc_id", "left_semi"))

    own = (
        texts.mapInArrow(_exploded(shingle), "shingle long, doc long")
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc").alias("doc"))
        .where("n = 1")
        .groupBy("doc")
        .agg(F.count("*").alias("own"))
    )
    sizes = copies.select("doc", "size").join(own, "doc", "left")
    sizes = sizes.select("doc", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    able = stored(shared.join(sizes.where(f"100 * common >= {percent} * size"), "doc"))

    # the member with the smallest share of shingles of its own is the likeliest origin of the others
    centres = able.groupBy("key").agg(F.min(F.struct((-F.col("common") / F.col("size")).alias("share"), "doc")).alias("centre"))
    votes = able.join(centres.select("key", F.col("centre.doc").alias("centre")), "key").where("doc <> centre")
    votes = votes.groupBy("doc", "centre").agg(F.count("*").alias("n"))
    nearest = votes.groupBy("doc").agg(F.max(F.struct("n", (-F.col("centre")).alias("first"))).alias("best"))
    nearest = nearest.select(F.col("doc").alias("a"), (-F.col("best.first")).alias("b"))
    tested = stored(_compared(nearest, texts, shingle, percent))
    links = tested.where("linked").select("a", "b")
    groups = components(links)

    facts = sizes.join(groups, F.col("doc") == F.col("node"), "left").join(
        tested.select(F.col("a").alias("doc"), F.col("b").alias("centre"), "shared"), "doc", "left"
    )
    facts = facts.select(
        "doc", "size", "common", F.coalesce("component_id", "doc").alias("part"), F.coalesce("centre", "doc").alias("centre"), "shared"
    )
    placed = able.select("key", "doc").join(facts, "doc")
    parts = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    apart = stored(placed.join(parts.select("key"), "key"))
    beyond = tested.select(F.col("a").alias("doc"), F.explode("extra").alias("shingle")).join(facts, "doc")
    common = F.least("common", "common_b")
    of_centre = F.when(F.col("centre") == F.col("centre_b"), F.least("shared", "shared_b")).otherwise(common)
    pairs = (
        _apart(apart, ["key"], percent, of_centre)
        .unionByName(_apart(beyond, ["centre", "shingle"], percent, common))
        .distinct()
        .join(tested.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    more = _compared(pairs, texts, shingle, percent).where("linked").select("a", "b")
    links = stored(links.unionByName(more))
    groups = components(links)

    roots = copies.join(groups, F.col("doc") == F.col("node"), "left").select(
        "digest", F.coalesce("component_id", "doc").alias("component_id")
    )
    found = filled.join(roots, "digest").select("doc_id", "n_shingles", "component_id")
    blank = signed.where("n_shingles = 0 or doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(blank).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by three-word shingles, 85% alike or more."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, percent=85)
