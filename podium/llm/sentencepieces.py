"""Encode texts with a SentencePiece model and decode them again.

SentencePiece marks the start of each word with U+2581 and, in the models taken
here, has no piece that holds a mark after another character.  A text can
therefore be cut before each run of marks, and the parts encoded one by one.  Words
repeat, so each task keeps a table of the distinct marked words that it has met,
segments a word when it first occurs, and joins the ids back in the order of the
text.  Decoding cuts the ids in the same places and keeps the same kind of table.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
_MARKED = re.compile(f"[ {MARK}]+[^ {MARK}]*")
#: Words, or characters if these are more, that a task's table holds before it starts anew.
TABLE_SIZE = 1 << 19
#: Words that are looked up at a time.
GROUP_WORDS = 1 << 17


class _Table:
    """The value of each key, made by ``make`` from a list of keys when it first occurs."""

    def __init__(self, make, characters: int):
        self.make, self.characters = make, characters
        self.values, self.size = {}, 0

    def look_up(self, rows):
        """The values of each row of keys, in order."""
        waiting, n = [], 0
        for keys in rows:
            waiting.append(keys)
            n += len(keys)
            if n >= GROUP_WORDS:
                yield from self._group(waiting)
                waiting, n = [], 0
        yield from self._group(waiting)

    def _group(self, rows):
        asked = set().union(*rows)
        if self.size > TABLE_SIZE:
            self.values, self.size = {}, 0
        new = list(asked - self.values.keys())
        self.values.update(zip(new, self.make(new), strict=True))
        self.size += sum(1 + len(key) // self.characters for key in new)
        for keys in rows:
            yield list(map(self.values.__getitem__, keys))


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _checked(path: str) -> bytes:
    """The model file; ValueError if it has pieces or rules that reach across marks."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        content = file.read()
    model = sentencepiece_model_pb2.ModelProto.FromString(content)
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
        raise ValueError(f"{path} changes texts before it encodes them")
    if any(MARK in piece.piece.lstrip(MARK) for piece in model.pieces):
        raise ValueError(f"{path} has pieces that reach across words")
    return content


def _encode(model):
    def encode(batches):
        pieces = _processor(model.value)
        begin, end, mark = (np.array([i], "<u4").tobytes() for i in (pieces.bos_id(), pieces.eos_id(), pieces.piece_to_id(MARK)))

        def segment(words: list[str]) -> list[bytes]:
            # the processor puts the first mark back, but not before nothing
            found = pieces.encode([word[1:] for word in words], num_threads=1)
            packed = array("I", chain.from_iterable(found)).tobytes()
            ends = (4 * np.cumsum(list(map(len, found)), dtype=np.int64)).tolist()
            return [packed[a:b] or mark for a, b in pairwise([0, *ends])]

        table = _Table(segment, 64)
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            words = (_MARKED.findall(" " + text) if text else () for text in texts)
            found = [b"".join((begin, *ids, end)) for ids in table.look_up(words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    return encode


def _decode(model):
    def decode(batches):
        pieces = _processor(model.value)
        size = pieces.get_piece_size()
        control = np.array([pieces.is_control(i) for i in range(size)])
        marked = np.array([pieces.id_to_piece(i).startswith(MARK) for i in range(size)])

        def words(ids) -> list[bytes]:
            ids = np.frombuffer(ids.as_py() or b"", "<u4")
            ids = ids[~control[ids]]
            cuts = (4 * np.flatnonzero(marked[ids])).tolist()
            if not cuts or cuts[0]:
                cuts.insert(0, 0)
            packed = ids.tobytes()
            return [packed[a:b] for a, b in pairwise([*cuts, len(packed)])]

        def join(words: list[bytes]) -> list[str]:
            ids = np.frombuffer(b"".join(words), "<u4").tolist()
            ends = (np.cumsum(list(map(len, words)), dtype=np.int64) // 4).tolist()
            return pieces.decode([ids[a:b] for a, b in pairwise([0, *ends])], num_threads=1)

        table = _Table(join, 256)
        for batch in batches:
            # the processor drops the mark at the start of what it decodes, which is right for the first word only
            texts = [" ".join(found) for found in table.look_up(map(words, batch.column(1)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return decode


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """Encode each text with the SentencePiece model file ``model``.

    Takes doc_id and text.  Returns one row for each row with doc_id and ids, the
    ids as little-endian unsigned 32-bit integers, with those of begin and end.  A
    null text is encoded as an empty one.  Raises ValueError for a model that
    rewrites texts or has pieces that reach across words.
    """
    documents = documents.select("doc_id", F.col("text").cast("string"))
    content = documents.sparkSession.sparkContext.broadcast(_checked(model))
    return documents.mapInArrow(_encode(content), documents.select("doc_id", F.lit(b"").alias("ids")).schema)


def decoded(tokens: DataFrame, model: str) -> DataFrame:
    """Add text, what the ids stand for, to doc_id and ids as :func:`encoded` gives them; null ids give an empty text."""
    tokens = tokens.select("doc_id", "ids")
    content = tokens.sparkSession.sparkContext.broadcast(_checked(model))
    return tokens.mapInArrow(_decode(content), tokens.withColumn("text", F.lit("")).schema)


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Number of token ids of every document, and digests of the ids and of the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = decoded(encoded(spark.read.parquet(f"{root}/documents.parquet"), model), model)
    return found.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
