"""Remove passages that an earlier document, or the same one, already has.

A window of consecutive words is repeated if its word sequence starts earlier
elsewhere.  Each window has a minimiser, the five words in it with the least hash.
Consecutive windows with the same minimiser travel together as one packed string
to the bucket of that minimiser.  In a bucket, strings are read in document order,
and the first one to hold a window keeps it.  A minimiser that only one string has
can't belong to a repeated window, so minimisers are matched first, without the
text, and only strings that meet another one are packed and sent.

A minimiser with a notable share of all strings, such as one in a line that many
pages have, would make a bucket that only one task can read.  The windows of
these few minimisers are dealt out singly: their first places come from an
aggregate, and a join finds all later ones.  A window with a notable share of these
is dealt to several tasks, each with its first place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from podium.llm import words
from podium.llm.storage import stored

MINIMISER = 5
#: A minimiser counts as frequent if it has at least 1 in FREQUENT strings, so there are at most as many of them.
FREQUENT = 20_000
#: A window that is dealt out singly is split into PARTS if it has at least 1 in SPLIT places.
SPLIT, PARTS = 1_000, 64
_WORD_NUMBER = (1 << 32) - 1


def _runs(text: words.Texts, size: int):
    """Runs of windows with one minimiser: its hash, document, first window and number of windows."""
    found = words.split(text.data, text.offsets, words.WHITE_SPACE)
    candidates = words.runs(found.hash, MINIMISER)
    if len(found.hash) < size:
        none = np.zeros(0, np.int64)
        return none, none, none, none, found
    least = np.lib.stride_tricks.sliding_window_view(candidates, size - MINIMISER + 1).argmin(axis=1) + np.arange(len(found.hash) - size + 1)
    document = np.searchsorted(found.first, np.arange(len(least)), "right") - 1
    fits = np.arange(len(least)) + size <= found.first[document + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (document[1:] != document[:-1])
    start = np.flatnonzero(new & fits)
    ends = np.flatnonzero(np.append(new[1:] | ~fits[1:], True) & fits) + 1
    return candidates[least[start]].view(np.int64), document[start], start, ends - start, found


def _frequent(size: int):
    """Minimisers with a notable share of this task's strings, and how many strings it has."""

    def frequent(batches):
        keys = [np.zeros(0, np.int64), *(_runs(text, size)[0] for text in words.texts(batches))]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        total = counts.sum()
        keep = counts * FREQUENT >= total
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *keys[keep].tolist()], pa.int64()), pa.array([int(total), *counts[keep].tolist()], pa.int64())], ["key", "n"]
        )

    return frequent


def _index(size: int, frequent):
    """Minimiser and place of all strings whose minimiser isn't frequent; the version is in the upper half of start."""

    def index(batches):
        for text in words.texts(batches):
            keys, documents, starts, counts, found = _runs(text, size)
            rare = ~np.isin(keys, frequent.value)
            documents = documents[rare]
            ids, versions = (text.rows.column(i).to_numpy()[documents] for i in (0, 2))
            columns = [keys[rare], ids, (versions << 32) + starts[rare] - found.first[documents], counts[rare]]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], ["key", "doc", "start", "n"])

    return index


def _met(batches):
    """Of rows in order of key, those whose key another row has."""
    last, met = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        # the last row of a batch waits for the first one of the next
        rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        keys = rows["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        keep = np.append(same, False) | np.insert(same, 0, met)
        last, met = rows.slice(len(keys) - 1).to_batches()[0], bool(keep[-1])
        keep[-1] = False
        yield from rows.filter(pa.array(keep)).to_batches()
    if met:
        yield last


def _packed(size: int):
    """The strings at the places listed with each text."""

    def packed(batches):
        for batch in batches:
            keys, documents, starts, strings = [], [], [], []
            for document, text, places in zip(*(batch.column(i) for i in range(3)), strict=True):
                parts = text.as_py().encode().split()
                for place in places.as_py():
                    keys.append(place["key"])
                    documents.append(document.as_py())
                    starts.append(place["start"])
                    first = place["start"] & _WORD_NUMBER
                    strings.append(b" ".join(parts[first : first + place["n"] + size - 1]))
            columns = [pa.array(keys, pa.int64()), pa.array(documents, pa.int64()), pa.array(starts, pa.int64()), pa.array(strings, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "doc", "start", "words"])

    return packed


def _windows(packed: bytes, size: int) -> list[bytes]:
    parts = packed.split(b" ")
    return [b" ".join(parts[i : i + size]) for i in range(len(parts) - size + 1)]


def _later(size: int):
    """Of strings in order of key, document and start: the windows that came before."""

    def later(batches):
        last, seen, waiting = None, set(), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            same = keys[1:] == keys[:-1]
            # a string alone with its minimiser is new; those at the ends may have company in the next batch
            read = np.flatnonzero(np.append(same, True) | np.insert(same, 0, True))
            documents, places = [], []
            rows = batch.take(pa.array(read))
            for key, document, start, packed in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                if key != last:
                    last, seen, waiting = key, set(), packed
                    continue
                if waiting is not None:
                    seen.update(_windows(waiting, size))
                    waiting = None
                for i, window in enumerate(_windows(packed, size), start):
                    if window in seen:
                        documents.append(document)
                        places.append(i)
                    else:
                        seen.add(window)
            yield pa.RecordBatch.from_arrays([pa.array(documents, pa.int64()), pa.array(places, pa.int64())], ["doc", "start"])

    return later


def _single(size: int, frequent):
    """Every window with a frequent minimiser by itself, as a 128-bit digest."""

    def single(batches):
        for text in words.texts(batches):
            keys, documents, starts, counts, found = _runs(text, size)
            ids, versions = (text.rows.column(i).to_pylist() for i in (0, 2))
            digests, owners, places = [], [], []
            known, parts = -1, []
            for i in np.flatnonzero(np.isin(keys, frequent.value)).tolist():
                document, count = int(documents[i]), int(counts[i])
                if document != known:
                    known, parts = document, text.data[text.offsets[document] : text.offsets[document + 1]].tobytes().split()
                first = int(starts[i] - found.first[document])
                for start in range(first, first + count):
                    digests.append(hashlib.blake2b(b" ".join(parts[start : start + size]), digest_size=16).digest())
                    places.append((versions[document] << 32) + start)
                owners += [ids[document]] * count
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(owners, pa.int64()), pa.array(places, pa.int64())], ["high", "low", "doc", "start"]
            )

    return single


def _remove(size: int):
    def remove(batches):
        for batch in batches:
            rows = []
            for text, starts in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                parts = (text or b"").split()
                if starts:
                    starts = np.bitwise_and(starts, _WORD_NUMBER)
                    change = np.zeros(len(parts) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.add(starts, size), -1)
                    kept = [parts[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                else:
                    kept = parts
                rows.append((len(parts), len(parts) - len(kept), b" ".join(kept)))
            counts, removed, texts = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return remove


def _versions(named: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add ``version``, which tells texts with one doc_id apart; also the table with one row for each text.

    It is 0 where the doc_id is unique, and otherwise 31 bits of the text's hash.
    """
    shared = named.groupBy("doc_id").count().where("count > 1")
    if shared.isEmpty():
        named = named.withColumn("version", F.lit(0).cast("long"))
        return named, named
    digest = F.shiftrightunsigned(F.xxhash64("text"), 33)
    named = named.join(shared, "doc_id", "left").select("doc_id", "text", F.when(F.col("count") > 1, digest).otherwise(0).alias("version"))
    return named, named.dropDuplicates(["doc_id", "version"])


def without_repeats(documents: DataFrame, size: int = 20) -> DataFrame:
    """Remove each word that lies in a repeated window of ``size`` words.

    Takes doc_id and text.  A window is repeated if its words, unchanged, also start
    in a document with a smaller doc_id or earlier in the same one; windows are
    judged on the input, not on what is left.  Rows equal in both columns are one
    document and lose the same words; of different texts with one doc_id, one counts
    as the earlier.
    Returns one row for each row with doc_id, n_words, n_removed and text, the
    words left, joined by one space.  A null text has no words; a document
    shorter than a window keeps all of its words, and so does one without doc_id.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    if documents.schema["doc_id"].dataType != LongType():
        # a cast that changes nothing would keep Spark from sending the texts once for both joins
        documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    named, texts = _versions(documents.where("doc_id is not null"))
    counts = texts.mapInArrow(_frequent(size), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("key").isNull()).collect()
    total = rows[0].n if rows else 0
    frequent = [row.key for row in counts.where(F.col("key").isNotNull() & (F.col("n") * FREQUENT >= total) & (F.col("n") > 9)).collect()]
    frequent = spark.sparkContext.broadcast(np.array(frequent, np.int64))

    index = texts.mapInArrow(_index(size, frequent), "key long, doc long, start long, n int")
    met = index.repartition("key").sortWithinPartitions("key").mapInArrow(_met, index.schema)
    version = F.shiftright("start", 32).alias("of")
    same = (F.col("doc_id") == F.col("doc")) & (F.col("version") == F.col("of"))
    places = met.groupBy("doc", version).agg(F.collect_list(F.struct("key", "start", "n")).alias("places"))
    asked = texts.join(places, same).select("doc_id", "text", "places")
    strings = asked.mapInArrow(_packed(size), "key long, doc long, start long, words binary")
    rare = strings.repartition("key").sortWithinPartitions("key", "doc", "start").mapInArrow(_later(size), "doc long, start long")

    single = texts.mapInArrow(_single(size, frequent), "high long, low long, doc long, start long")
    first = single.groupBy("high", "low").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1"))
    often = F.col("n") * SPLIT >= F.lit(first.agg(F.sum("n")).first()[0] or 0)
    # at most SPLIT rows
    split = F.broadcast(first.where(often).select("high", "low", F.lit(True).alias("split")))
    part = F.when(F.col("split"), F.pmod(F.xxhash64("doc", "start"), F.lit(PARTS))).otherwise(0)
    parts = F.when(often, F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).otherwise(F.array(F.lit(0).cast("long")))
    dealt = single.join(split, ["high", "low"], "left").withColumn("part", part)
    owned = first.select("high", "low", "first", F.explode(parts).alias("part"))
    common = stored(dealt.join(owned, ["high", "low", "part"]).where(F.struct("doc", "start") > F.col("first")).select("doc", "start"))
    repeated = rare.unionByName(common).groupBy("doc", version).agg(F.collect_list("start").alias("starts"))
    found = named.join(repeated, same, "left").select("doc_id", "text", "starts")
    nameless = documents.where("doc_id is null").withColumn("starts", F.lit(None).cast("array<long>"))
    return found.unionByName(nameless).mapInArrow(_remove(size), "doc_id long, n_words long, n_removed long, text string")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
