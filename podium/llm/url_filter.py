"""Judge URLs by domain rules and, where none fits, by how their characters read.

Two character models, one of URLs that the rules allow and one of those they
block, give the probability of each character after the last four, three, two,
one and no characters, each order smoothed by the next shorter one.  A URL's score
is the difference of its mean log-likelihoods.  The threshold is the one that
separates a held-out fifth of the ruled URLs best.  That fifth then joins the models.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import words

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
ORDER = 5
#: Counts of character runs are kept in a table of fixed size, whatever the number of URLs.
SLOT_BITS = 17
_DIGITS = np.arange(256, dtype=np.uint8)
_DIGITS[48:58] = 48


def _grams(text: words.Texts):
    """For each order, the slots of the runs that end at each byte, and where such a run fits the URL."""
    data = _DIGITS[text.data].astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(text.offsets[:-1], np.diff(text.offsets))
    gram = np.zeros(len(data), np.uint64)
    for order in range(1, ORDER + 1):
        # a run is the byte before all others, then the run of one less
        gram[order - 1 :] |= (data[: len(data) - order + 1] + np.uint64(1)) << np.uint64(9 * (order - 1))
        yield (words.mix(gram) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), place >= order - 1


def _count(batches):
    counts = np.zeros((2, 1 << SLOT_BITS), np.int64)
    for text in words.texts(batches, "url"):
        allowed = np.repeat(text.rows.column(1).to_numpy(zero_copy_only=False).astype(bool), np.diff(text.offsets))
        for slots, fits in _grams(text):
            for side in (0, 1):
                counts[side] += np.bincount(slots[fits & (allowed == side)], minlength=1 << SLOT_BITS)
    slots = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[0, slots]), pa.array(counts[1, slots])], ["slot", "blocked", "allowed"])


def _fit(known: DataFrame) -> list[tuple[np.ndarray, float]]:
    """Counts of character runs and the number of characters, of blocked and of allowed URLs."""
    counted = known.mapInArrow(_count, "slot long, blocked long, allowed long")
    table = counted.groupBy("slot").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")).toArrow()
    models = []
    for side in ("blocked", "allowed"):
        counts = np.zeros(1 << SLOT_BITS)
        counts[table["slot"].to_numpy()] = table[side].to_numpy()
        models.append((counts, counts.sum() / ORDER))
    return models


def _score(broadcast):
    def score(batches):
        for text in words.texts(batches, "url"):
            gain = np.zeros(len(text.data))
            for sign, (counts, total) in zip((-1, 1), broadcast.value, strict=True):
                chance, context = np.full(len(text.data), 1 / 256), np.full(len(text.data), total)
                for slots, fits in _grams(text):
                    seen = counts[slots]
                    chance = np.where(fits, (seen + 4 * chance) / (context + 4), chance)
                    # the run that ends one byte earlier is the context of the next order
                    context = np.concatenate([[0], seen[:-1]])
                    context = np.maximum(context, 0)
                gain += sign * np.log(np.minimum(chance, 1))
            sums = np.concatenate([[0], np.cumsum(gain)])[text.offsets]
            mean = np.diff(sums) / np.maximum(1, np.diff(text.offsets))
            yield pa.RecordBatch.from_arrays([*text.rows.columns, pa.array(mean)], [*text.rows.schema.names, "score"])

    return score


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits, and what it says; null if none does."""
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda x: len(x[1])):
        domain, start = text[: text.index("/")], text[text.index("/") :]
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        found, verdict = F.when(fits, text).otherwise(found), F.when(fits, says).otherwise(verdict)
    return found, verdict


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Allow or block every URL.

    Takes page_id and url.  A rule is a domain and the start of a path; it holds
    for the domain and those below it, and the longest rule decides.  The models
    learn from all URLs that a rule decides.  Returns one row for each row with
    page_id, url, host, path, rule, score and verdict.  A null or empty URL
    scores 0.  If the rules allow or block nothing here, there is nothing to
    learn from, and URLs without a rule are allowed.
    """
    spark = pages.sparkSession
    host, path = parts(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found, says = rule(F.col("host"), F.col("path"), rules)
    ruled = ruled.withColumns({"rule": found, "says": says})

    known = ruled.where("says is not null").select("url", (F.col("says") == "allow").alias("allowed"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    models = _fit(known.where(~held_out))
    model = spark.sparkContext.broadcast(models)

    threshold = float("-inf")
    if all(total for _, total in models):
        scored = known.where(held_out).mapInArrow(_score(model), "url string, allowed boolean, score double")
        step = F.round(F.greatest(F.lit(-9.0), F.least(F.lit(9.0), "score")), 2)
        rows = scored.groupBy(step.alias("score")).agg(F.count_if("allowed"), F.count_if(~F.col("allowed"))).collect()
        scores, good, bad = np.array(sorted(map(tuple, rows)) or [(0, 1, 1)], float).T
        # share of allowed URLs that a threshold at each score loses, and of blocked ones that it lets through
        lost = (np.cumsum(good) - good) / max(1, good.sum()) + bad[::-1].cumsum()[::-1] / max(1, bad.sum())
        best = int(lost.argmin())
        # halfway to the next lower score, so that URLs a little less typical than the known ones pass
        threshold = float(scores[max(0, best - 1) : best + 1].mean())
        rest = _fit(known.where(held_out))
        model = spark.sparkContext.broadcast([(a + b, m + n) for (a, m), (b, n) in zip(models, rest, strict=True)])
    judged = ruled.mapInArrow(_score(model), "page_id long, url string, host string, path string, rule string, says string, score double")
    verdict = F.coalesce("says", F.when(F.col("score") >= threshold, "allow").otherwise("block"))
    return judged.withColumn("verdict", verdict).drop("says")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet")).select("page_id", "host", "path", "rule", "verdict", "score")
