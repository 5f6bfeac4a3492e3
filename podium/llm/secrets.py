"""Find and mask credentials in texts, with built-in column functions only.

Patterns find credentials of a known form.  Other long strings are judged by
their Shannon entropy in a sliding window: as the window moves on, the counts of
only two characters change, and the entropy is updated from these.  A string is
reported if some window without a placeholder reaches the threshold of the string's
character class, unless the whole string has an ordinary form.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_VALUE = "[A-Za-z0-9+/_.=-]+"
_ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
#: Character classes, the first that fits counts, with the entropy in bits a character that makes a secret.
#: Long ordinary words stay below 3.6; of random strings of 32 characters 9 in 10 or more reach their threshold.
CLASSES = (
    ("[0-9]+", 2.9),
    ("[0-9A-Fa-f-]+", 3.0),
    ("[a-z/_-]+|[A-Z/_-]+|[A-Z]?[a-z]+", 3.6),
    ("[A-Za-z/_-]+", 3.8),
    (".*", 3.6),
)
#: UUIDs, and words or numbers shorter than a window, joined by signs.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    r"|^[+/_=-]*([a-z]{1,19}|[0-9]{1,19})([+/_=-]+([a-z]{1,19}|[0-9]{1,19}))*[+/_=-]*$"
)
_ROWS = ("abcdefghijklmnopqrstuvwxyz", "0123456789")
#: Placeholders, runs of one character, and pieces of the alphabet excuse the windows that hold them, and no others.
PLACEHOLDERS = r"(?i)example|sample|placeholder|your_|changeme|(.)\1{5}|" + "|".join(row[i : i + 8] for row in _ROWS for i in range(len(row) - 7))
#: Long strings are judged in pieces that share all but one character of a window.
_PIECES = f"(?=(.{{1,{256 + WINDOW - 1}}})).{{1,256}}"

# Private-use characters that stand around matches while positions are read off.
_OPEN, _CLOSE, _OTHER = "\ue000", "\ue001", "\ue002"
_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: str, wanted: Callable[[Column], Column]) -> Column:
    """Spans of the pattern's leftmost non-overlapping matches that are ``wanted``."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_OPEN}$1{_CLOSE}"), f"[{_OPEN}{_CLOSE}]", -1)

    def step(state: Column, part: Column) -> Column:
        end = state.at + F.length(part)
        span = F.struct(state.at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        spans = F.when(state.inside & wanted(part), F.concat(state.spans, F.array(span).cast(_SPANS))).otherwise(state.spans)
        return F.struct(end.alias("at"), (~state.inside).alias("inside"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(parts) > 1, F.aggregate(parts, start, step, lambda state: state.spans)).otherwise(F.array().cast(_SPANS))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of a text that hold no placeholder."""
    times_log = lambda n: F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)
    count = lambda part, char: F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        first = F.greatest(F.lit(1), i - window + 1)
        enters, leaves = F.substring(text, i, F.lit(1)), F.substring(text, i - window, F.lit(1))
        more = count(F.substring(text, first, i - first), enters)
        less = count(F.substring(text, i - window, F.lit(window)), leaves)
        total = state.total + times_log(more + 1) - times_log(more)
        total -= F.when(i > window, times_log(less) - times_log(less - 1)).otherwise(0.0)
        entropy = F.log2(F.lit(float(window))) - total / window
        judged = (i >= window) & ~F.substring(text, i - window + 1, F.lit(window)).rlike(PLACEHOLDERS)
        return F.struct(total.alias("total"), F.when(judged, F.greatest(state.best, entropy)).otherwise(state.best).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(text)), start, step, lambda state: state.best)


def _random(part: Column) -> Column:
    least = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(part.rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(least)
    pieces = F.regexp_extract_all(part, F.lit(_PIECES), F.lit(1))
    return F.when(~part.rlike(ALLOWED), F.exists(pieces, lambda piece: highest_entropy(piece) >= least)).otherwise(False)


def secret_spans(text: Column) -> tuple[Column, Column]:
    """Spans (start, kind, end) of known forms, and of further strings of high entropy.

    Positions count code points, the end is exclusive, kind is an index of KINDS.
    Null has no spans.
    """
    text = F.coalesce(text, F.lit(""))
    marked = text.contains(_OPEN) | text.contains(_CLOSE)
    text = F.when(marked, F.translate(text, _OPEN + _CLOSE, _OTHER * 2)).otherwise(text)
    value = lambda part: F.length(F.regexp_extract(part, f"{_ASSIGN}({_VALUE})", 1)) >= 6
    always = lambda part: F.lit(True)
    known = F.concat(
        _matches(text, _ASSIGN + _VALUE, "assign", value),
        _matches(text, "AKIA[A-Z0-9]{16,}", "access", always),
        _matches(text, "[0-9a-f]{24,}", "hex", always),
    )
    return F.array_sort(known), _matches(text, CANDIDATE, "entropy", _random)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add ``known`` and ``spans`` to the rows of ``documents``, in order of start.

    ``known`` holds the spans of known forms, ``spans`` these and the strings of
    high entropy that reach beyond them.  Columns of these names are replaced.
    Null and empty texts have no spans.
    """
    known, random = secret_spans(F.col("text"))
    found = documents.withColumns({"known": known, "spans": random})
    covered = lambda at, other: F.when(other.start <= at, F.greatest(at, other.end)).otherwise(at)
    beyond = lambda span: F.aggregate("known", span.start, covered) < span.end
    return found.withColumn("spans", F.array_sort(F.concat("known", F.filter("spans", beyond))))


def masked(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with a mask in place of every span; spans that overlap get one."""

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state.at + 1, span.start - state.at)
        pieces = F.when(span.start >= state.at, F.concat(state.pieces, F.array(between, F.lit(mask)))).otherwise(state.pieces)
        return F.struct(F.greatest(state.at, span.end).alias("at"), pieces.alias("pieces"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    rest = lambda state: F.concat(F.array_join(state.pieces, ""), F.substring(text, state.at + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and place of credentials in every document."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("known", lambda x: x.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
