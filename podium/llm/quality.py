"""Grade documents with an ordinal classifier fitted to rated ones.

Grades are ordered, so one weight per feature moves a document along a single
scale, and ordered thresholds cut this scale into grades (a cumulative-link
model).  Features are the words that occur, hashed, and how often pairs of
character classes do, which tells shouting, tables and other junk from prose.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from podium.llm import words

WORD_BITS = 18
#: The model is fitted to at most this many rated documents, those with the least hash of their id.
SAMPLE_ROWS = 12_000
_ROUNDS, _RATE, _PENALTY, _LEAST_DOCUMENTS = 150, 0.1, 5e-4, 20

# Lower case, upper case, digits, space, line ends, bytes above ASCII; every other character is a class of its own.
_CLASS = np.arange(256) % 128
for _i, _members in enumerate((range(97, 123), range(65, 91), range(48, 58), (32,), (9, 10, 13), range(128, 256))):
    _CLASS[list(_members)] = _i
_PAIRS = 1 << 14
FEATURES = (1 << WORD_BITS) + _PAIRS


def _features(text: words.Texts):
    """Sorted feature numbers and values of each document."""
    found = words.split(words.lower(text.data), text.offsets, words.NOT_ALPHANUMERIC)
    slots = (found.hash >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    classes = _CLASS[text.data]
    for i, (low, high) in enumerate(zip(text.offsets[:-1], text.offsets[1:], strict=True)):
        present = np.unique(slots[found.first[i] : found.first[i + 1]])
        pairs, counts = np.unique(classes[low : high - 1] * 128 + classes[low + 1 : high], return_counts=True)
        yield np.concatenate([present, pairs + (1 << WORD_BITS)]), np.concatenate([np.ones(len(present)), 12 * np.sqrt(counts / max(1, high - low))])


def _rated(batches):
    for text in words.texts(batches):
        indices, values = zip(*_features(text), strict=True)
        yield pa.RecordBatch.from_arrays(
            [text.rows.column(1), pa.array(indices, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["grade", "indices", "values"]
        )


class Model(NamedTuple):
    """Feature weights, and thresholds between neighbouring grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """The chance of each grade above the lowest, or a higher one, by document."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -40, 40)))


def _fit(grades: np.ndarray, lengths: np.ndarray, indices: np.ndarray, values: np.ndarray, n_grades: int) -> Model:
    """Least penalised loss by full-batch Adam; every document has a feature."""
    rows = np.repeat(np.arange(len(grades)), lengths)
    keep = np.bincount(indices, minlength=FEATURES)[indices] >= _LEAST_DOCUMENTS
    rows, indices, values = rows[keep], indices[keep], values[keep]
    used, indices = np.unique(indices, return_inverse=True)
    above = grades[:, None] > np.arange(n_grades - 1)
    shares = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    # parameters: weights, the first threshold, and the logarithms of the gaps to the next ones
    cuts = -np.log(shares / (1 - shares))
    at = np.concatenate([np.zeros(len(used)), cuts[:1], np.log(np.maximum(0.05, np.diff(cuts)))])
    mean, square = np.zeros(len(at)), np.zeros(len(at))
    places = np.arange(len(grades))
    for step in range(1, _ROUNDS + 1):
        weights, gaps = at[: len(used)], np.exp(at[len(used) + 1 :])
        thresholds = at[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)])
        scores = np.bincount(rows, values * weights[indices], len(grades))
        tails = np.column_stack([np.ones(len(grades)), Model(weights, thresholds).tails(scores), np.zeros(len(grades))])
        high, low = tails[places, grades], tails[places, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        # slopes of the log-chance of the right grade by the thresholds below and above it
        below, over = -high * (1 - high) / chance, low * (1 - low) / chance
        by_cut = np.array([(below * (grades == k + 1) + over * (grades == k)).mean() for k in range(n_grades - 1)])
        by_score = -(below + over) / len(grades)
        slope = np.concatenate([
            -np.bincount(indices, values * by_score[rows], len(used)) + _PENALTY * weights,
            [-by_cut.sum()],
            [-by_cut[k:].sum() * gaps[k - 1] for k in range(1, n_grades - 1)],
        ])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        rate = _RATE * (1 - step / (_ROUNDS + 1))
        at = at - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    found = np.zeros(FEATURES, np.float32)
    found[used] = at[: len(used)]
    return Model(found, at[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(at[len(used) + 1 :]))]))


def fit_grades(documents: DataFrame, ratings: DataFrame, n_grades: int, sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """Fit the classifier to the texts of rated documents; None if there are none.

    Takes doc_id and text, and doc_id and grade, a number from 0 to ``n_grades`` - 1;
    ratings with a null are ignored.
    """
    ratings = ratings.select("doc_id", F.col("grade").cast("int")).where("doc_id is not null and grade is not null")
    sample = ratings.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade")
    table = texts.mapInArrow(_rated, "grade int, indices array<int>, values array<float>").toArrow().combine_chunks()
    if not table.num_rows:
        return None
    # rows arrive in any order; a fixed one makes reruns agree
    columns = [table[name].combine_chunks() for name in ("grade", "indices", "values")]
    lengths = np.diff(columns[1].offsets.to_numpy())
    return _fit(columns[0].to_numpy(), lengths, columns[1].flatten().to_numpy(), columns[2].flatten().to_numpy().astype(float), n_grades)


def _grade(broadcast):
    def grade(batches):
        model = broadcast.value
        for text in words.texts(batches):
            scores = np.array([model.weights[indices] @ values for indices, values in _features(text)])
            tails = model.tails(scores)
            yield pa.RecordBatch.from_arrays([*text.rows.columns, pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])], [*text.rows.schema.names, "expected_grade", "top_chance"])

    return grade


def grade_documents(documents: DataFrame, model: Model | None) -> DataFrame:
    """Add expected_grade and top_chance, the chance of the highest grade, to all rows.

    Columns of these names are replaced.  Null and empty texts are graded by the
    thresholds alone.  Without a model both are null.
    """
    documents = documents.drop("expected_grade", "top_chance")
    if model is None:
        return documents.withColumns({name: F.lit(None).cast("double") for name in ("expected_grade", "top_chance")})
    broadcast = documents.sparkSession.sparkContext.broadcast(model)
    schema = StructType(list(documents.schema)).add("expected_grade", "double").add("top_chance", "double")
    return documents.mapInArrow(_grade(broadcast), schema)


def label_grades(labels: DataFrame) -> DataFrame:
    """Ratings in three grades: toxic, clean but of low quality, clean and good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document, and whether it is more likely good than not."""
    documents, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit_grades(documents, label_grades(labels), 3)
    graded = grade_documents(documents.select("doc_id", "text"), model).drop("text")
    return graded.withColumn("accepted", F.coalesce(F.col("top_chance") >= 0.5, F.lit(True)))
