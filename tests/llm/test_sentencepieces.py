"""Encoding and decoding word by word agree with the SentencePiece library on whole texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from podium.llm import sentencepieces


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Made-up texts with marks, white space of all kinds, control names and characters without a piece."""
    draw = random.Random(3)
    parts = ["the", "Übung", " ", "  ", "     ", "▁", "\n", "\t", "\x00", "<s>", "</s>", "<0x41>", "日本語", "🎈", "é", "a" * 90, "1234", "　"]
    made = ["".join(draw.choices(parts, k=draw.randrange(1, 30))) for _ in range(400)]
    return [None, "", " ", "   ", "x ", " x", "�", "long " * 20_000, "z" * 20_000, *made]


def test_ids_and_texts_equal_those_of_the_library(spark, model):
    texts = _texts()
    rows = spark.createDataFrame([(i, text, 0) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    found = {row.doc_id: row for row in sentencepieces.decoded(sentencepieces.encoded(rows, model), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids, repr(text)
        assert found[i].text == library.decode(ids), repr(text)


def test_a_full_table_starts_anew(monkeypatch):
    monkeypatch.setattr(sentencepieces, "TABLE_SIZE", 2)
    monkeypatch.setattr(sentencepieces, "GROUP_WORDS", 3)
    made = []
    table = sentencepieces._Table(lambda keys: made.extend(keys) or [len(key) for key in keys], 3)
    assert list(table.look_up([["a", "bb", "a"], [], ["a", "dddd", "a"], ["a"]])) == [[1, 2, 1], [], [1, 4, 1], [1]]
    assert sorted(made) == ["a", "a", "bb", "dddd"]


def test_rows_of_the_document_job(spark, odd):
    found = sentencepieces.document_pieces(spark, odd)
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    def digests(row):
        ids = library.encode(row.text or "", add_bos=True, add_eos=True)
        return row.doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(library.decode(ids).encode()).hexdigest()

    documents = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, map(digests, documents)))


def test_no_rows(spark, model):
    rows = spark.createDataFrame([], "doc_id string, text string")
    assert sentencepieces.decoded(sentencepieces.encoded(rows, model), model).count() == 0
