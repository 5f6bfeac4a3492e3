"""Find every stretch of a text that repeats itself, and cut it down to its first period.

A run is a longest stretch of words in which words ``q`` apart are equal, at least two
periods long.  Periods under 12 are found by comparing each word with the one
``q`` places on.  Longer ones are looked for at scales that double.  At scale t, for
periods from 3t to 6t:

1. Positions are selected by hash: one stands out if the window of t words that starts
   there, or t words later, has the least hash of all those that start between.  This
   depends on 2t words only, so equal contexts are selected alike, and no stretch of
   text goes without a position for long.  Windows with a period up to t/3 don't count.
2. Two positions with equal contexts, 3t to 6t apart, propose their distance as a period.
3. Only texts of periodic pieces have too few positions.  There, two neighbouring runs of
   one small period, out of step with each other, propose the distances that match them.

Each proposal is extended both ways as far as the words agree.  Hashes of all windows
of 1, 2, 4... words make that a binary search, and all documents of a batch are worked on
at once.  The work grows with the words and the logarithm of the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm import words

#: Periods below this are found by direct comparison; the first scale is a third of it.
DIRECT = 12
_NONE = np.uint64(2**64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Runs:
    """Runs so far: start, end and smallest period of each, one row for each stretch."""

    def __init__(self):
        self.start = self.end = self.period = np.zeros(0, np.int64)

    def add(self, start, end, period) -> None:
        columns = [np.concatenate(pair) for pair in ((self.start, start), (self.end, end), (self.period, period))]
        order = np.lexsort(columns[::-1])
        start, end, period = (column[order] for column in columns)
        # a multiple of a run's period spans the same words
        new = np.ones(len(order), bool)
        new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
        self.start, self.end, self.period = start[new], end[new], period[new]

    def where(self, keep) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.start[keep], self.end[keep], self.period[keep]


def _covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of n places lie in any of the stretches from ``start`` up to ``end``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change)[:n] > 0


def _windows(row: np.ndarray, reach: list[int]) -> list[np.ndarray]:
    """Hashes of the windows of 1, 2, 4... words at each place, each over the part of the row that ``reach`` gives."""
    found = [row]
    for level, n in enumerate(reach[1:]):
        half = found[-1]
        later = np.zeros(n, np.uint64)
        rest = half[1 << level : n + (1 << level)]
        later[: len(rest)] = rest
        found.append(words.mix(half[:n] * _STEP + later))
    return found


def _agree(windows: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places a and b on (step 1), or before them (step -1)."""
    n = np.zeros(len(a), np.int64)
    for level in reversed(range(len(windows))):
        hashes, width = windows[level], 1 << level
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_] + step * n[open_], b[open_] + step * n[open_]
            if step < 0:
                x, y = x - width, y - width
            fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(hashes))
            open_, x, y = open_[fits], x[fits], y[fits]
            open_ = open_[hashes[x] == hashes[y]]
            n[open_] += width
    return n


def _short(row: np.ndarray, runs: _Runs) -> None:
    """Add all runs with periods below ``DIRECT``."""
    found = []
    for period in range(1, min(DIRECT, len(row))):
        equal = np.zeros(len(row) - period + 2, np.int8)
        equal[1:-1] = row[period:] == row[:-period]
        change = np.diff(equal)
        start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        keep = end - start >= period
        found.append((start[keep], end[keep] + period, np.full(int(keep.sum()), period)))
    if found:
        runs.add(*map(np.concatenate, zip(*found, strict=True)))


def _synchronised(windows: list[np.ndarray], level: int, n: int, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of selected positions with equal contexts, 3 to 6 times 2**level apart."""
    t = 1 << level
    hashes = windows[level][:n].copy()
    start, end, _ = runs.where((3 * runs.period <= t) & (runs.end - runs.start >= t) & (runs.start < n))
    hashes[_covered(n, start, end - t + 1)] = _NONE
    least = hashes
    for i in range(level):
        least = np.minimum(least[: -(1 << i)], least[1 << i :])
    least = np.minimum(least[:-1], least[1:])
    first, last = hashes[: len(least)], hashes[t : t + len(least)]
    at = np.flatnonzero((least != _NONE) & ((least == first) | (least == last)))
    context = windows[level + 1][at]
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    places, distances = [], []
    left, apart = np.arange(len(at)), 1
    while len(left):
        left = left[left + apart < len(at)]
        distance = at[left + apart] - at[left]
        near = (context[left + apart] == context[left]) & (distance < 6 * t)
        left, distance = left[near], distance[near]
        wide = distance >= 3 * t
        places.append(at[left[wide]])
        distances.append(distance[wide])
        apart += 1
    return np.concatenate(places or [at]), np.concatenate(distances or [at])


def _out_of_step(windows: list[np.ndarray], level: int, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances that match two neighbouring runs of the same small period."""
    t = 1 << level
    start, end, period = runs.where((3 * runs.period <= t) & (runs.end - runs.start >= 3 * t))
    order = np.lexsort((start, period))
    start, end, period = start[order], end[order], period[order]
    places, distances = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1])).tolist():
        q = int(period[i])
        turned = start[i] + np.arange(q)
        match = turned[_agree(windows, turned, np.full(q, start[i + 1]), 1) >= q]
        if len(match):
            longest = min(end[i] - start[i], end[i + 1] - start[i + 1], 6 * t - 1)
            distance = np.arange(3 * t + (start[i + 1] - match[0] - 3 * t) % q, longest + 1, q)
            places.append(end[i] - distance)
            distances.append(distance)
    return np.concatenate(places), np.concatenate(distances)


def find_runs(hashes: np.ndarray, first: np.ndarray, shortest: int = DIRECT) -> tuple[np.ndarray, ...]:
    """Document, start, length and period of all runs of ``shortest`` words or more, in order.

    Words are given by their hashes; those of document i are first[i]:first[i + 1].
    """
    lengths = np.diff(first)
    # longest documents first, so that each scale works on the front part of one row
    order = np.argsort(-lengths, kind="stable")
    begins = 1 + np.concatenate([[0], np.cumsum(lengths[order] + 1)])
    row = words.mix(np.arange(begins[-1], dtype=np.uint64))  # places between documents differ from all words
    place = np.zeros(len(lengths), np.int64)
    place[order] = begins[:-1]
    row[np.arange(len(hashes)) + np.repeat(place - first[:-1], lengths)] = hashes
    ordered = lengths[order]
    part = lambda least: int(begins[np.searchsorted(-ordered, -least, "right")])

    longest = int(ordered[0]) if len(ordered) else 0
    reach = [len(row), *(part(1 << level) for level in range(1, max(1, longest).bit_length()))]
    windows = _windows(row, reach)
    runs = _Runs()
    _short(row, runs)
    level = (DIRECT // 3).bit_length() - 1
    while 6 << level <= longest:
        proposed = zip(_synchronised(windows, level, part(6 << level), runs), _out_of_step(windows, level, runs), strict=True)
        at, period = map(np.concatenate, proposed)
        start = at - _agree(windows, at, at + period, -1)
        end = at + period + _agree(windows, at, at + period, 1)
        keep = end - start >= 2 * period
        runs.add(start[keep], end[keep], period[keep])
        level += 1

    start, end, period = runs.where(runs.end - runs.start >= shortest)
    document = order[np.searchsorted(begins, start, "right") - 1] if len(start) else start
    start, length = start - place[document], end - start
    order = np.lexsort((period, start, document))
    return document[order], start[order], length[order], period[order]


def _collapsed(text: words.Texts, found: words.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data = text.data.copy()
    start, end = found.start[kept], found.end[kept]
    document = np.searchsorted(found.first, np.flatnonzero(kept), "right") - 1
    follows = np.zeros(len(start), bool)
    follows[:-1] = document[1:] == document[:-1]
    # a word that another one follows has a byte of white space behind it
    data[end[follows]] = 0x20
    keep = _covered(len(data), start, end + follows)
    offsets = np.concatenate([[0], np.cumsum(keep)])[text.offsets]
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])]
    ).cast(pa.string())


def _without_runs(shortest: int):
    def without_runs(batches):
        for text in words.texts(batches):
            found = words.split(text.data, text.offsets, words.WHITE_SPACE)
            document, start, length, period = find_runs(found.hash, found.first, shortest)
            begin = found.first[document] + start
            kept = ~_covered(len(found.hash), begin + period, begin + length)
            runs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in (start, length, period)], ["start", "length", "period"])
            offsets = np.searchsorted(document, np.arange(text.rows.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [text.rows.column(0), pa.array(np.diff(found.first), pa.int64()), pa.ListArray.from_arrays(offsets, runs), _collapsed(text, found, kept)],
                ["doc_id", "n_words", "runs", "text"],
            )

    return without_runs


def without_runs(documents: DataFrame, shortest: int = DIRECT) -> DataFrame:
    """Find all periodic runs of ``shortest`` words or more and keep only the first period of each.

    Takes doc_id and text.  Returns one row for each row with doc_id, n_words, runs (an
    array of start, length and period in words, by start and then period) and text, the
    words that no run drops, joined by one space.  A run drops its words after the first
    period.  A null text has no words.
    """
    documents = documents.select("doc_id", F.col("text").cast("string"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(
        _without_runs(shortest), f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    )


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each row of :func:`without_runs`: the number of runs, the longest one, and digests of runs and text.

    Of equally long runs the first is taken, then the one with the smaller period.
    """
    runs = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("fewer"))))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.fewer")).alias("period"),
        F.expr("1000 * longest.length div -longest.fewer").alias("exponent_milli"),
        F.sha2(F.array_join(runs, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
