"""Attack and defence strengths from goal counts: a penalised Poisson regression.

The side ``a`` is expected to score exp(base + home * at_home + attack[a] - defence[b])
against ``b``.  The fit minimises, over both sides of all matches, expected goals minus
goals times their logarithm, plus half the sum of squares of all values.  That is
strictly convex, so there is one solution, and a gradient of length g is at most g away
from it.  Newton steps are solved by conjugate gradients.  Each product with the matrix
of second derivatives is one pass over the counts.  Tasks add up their vectors among
themselves; one with two numbers a team reaches the driver.  Steps may be rough, as the
next gradient corrects them, so their products are sent in single precision.
"""

from __future__ import annotations

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

#: Values of a vector that are added up together.
SLICE = 1 << 16


def _sides(batch: pa.RecordBatch):
    """Scorer, opponent, whether at home, matches and goals, for both sides of each row."""
    home, away, neutral, n, home_goals, away_goals = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    yield home, away, 1.0 - neutral, n, home_goals
    yield away, home, np.zeros(len(home)), n, away_goals


def _spread(teams: int, a, b, at_home, value) -> np.ndarray:
    """Sums of ``value`` at the places of all values that it depends on; a defence counts against it."""
    against = np.bincount(b, value, teams)
    return np.concatenate([np.bincount(a, value, teams), -against, [value.sum(), (value * at_home).sum()]])


def _expected(x: np.ndarray, teams: int, a, b, at_home) -> np.ndarray:
    return x[a] - x[teams + b] + x[-2] + x[-1] * at_home


def _summed(counts: DataFrame, part, size: int, sent: str = "f8") -> np.ndarray:
    """The sum of the vectors that ``part`` gives for each batch, sent as numbers of type ``sent``."""

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            for side in _sides(batch):
                total += part(*side)
        for start in range(0, size, SLICE):
            yield pa.RecordBatch.from_pydict({"start": [start], "sums": pa.array([total[start : start + SLICE].astype(sent).tobytes()], pa.binary())})

    def add(slices: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part.as_py(), sent).astype(float) for part in slices["sums"])
        return pa.table({"start": slices["start"][:1], "sums": pa.array([total.astype(sent).tobytes()], pa.binary())})

    schema = "start long, sums binary"
    total = np.zeros(size)
    for start, sums in counts.mapInArrow(run, schema).groupBy("start").applyInArrow(add, schema).collect():
        total[start : start + SLICE] = np.frombuffer(sums, sent)
    return total


def _slope(counts: DataFrame, x: np.ndarray, teams: int, scored: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The value to minimise, its gradient, and the diagonal of its second derivatives.

    ``scored`` has the sums of all goals, which turn a gradient into sums of expected ones.
    """
    x_sent = counts.sparkSession.sparkContext.broadcast(x)

    def part(a, b, at_home, n, goals):
        logarithm = _expected(x_sent.value, teams, a, b, at_home)
        expected = n * np.exp(logarithm)
        return np.concatenate([[(expected - goals * logarithm).sum()], _spread(teams, a, b, at_home, expected - goals)])

    value, *slope = _summed(counts, part, len(x) + 1)
    slope = np.array(slope)
    return value + x @ x / 2, slope + x, np.abs(slope + scored) + 1.0


def _newton_step(counts: DataFrame, x: np.ndarray, teams: int, slope: np.ndarray, diagonal: np.ndarray, tol: float) -> np.ndarray:
    """Solve for the step against ``slope`` until its residual is below ``tol``."""
    x_sent = counts.sparkSession.sparkContext.broadcast(x)

    def curved(direction: np.ndarray) -> np.ndarray:
        sent = counts.sparkSession.sparkContext.broadcast(direction)

        def part(a, b, at_home, n, goals):
            expected = n * np.exp(_expected(x_sent.value, teams, a, b, at_home))
            return _spread(teams, a, b, at_home, expected * _expected(sent.value, teams, a, b, at_home))

        return _summed(counts, part, len(x), "f4") + direction

    step, rest = np.zeros(len(x)), -slope
    scaled = rest / diagonal
    direction, size = scaled, rest @ scaled
    while np.linalg.norm(rest) > tol:
        bent = curved(direction)
        rate = size / (direction @ bent)
        step, rest = step + rate * direction, rest - rate * bent
        scaled = rest / diagonal
        direction, size = scaled + rest @ scaled / size * direction, rest @ scaled
    return step


def fit_strengths(counts: DataFrame, teams: int, tol: float = 1e-8) -> np.ndarray:
    """Attack of each team, defence of each team, base and home, with a gradient no longer than ``tol``.

    ``counts`` has, in this order, home and away (numbers of teams from 0), neutral (0.0
    or 1.0), matches, home_goals and away_goals, and should be cached.
    """
    x = np.zeros(2 * teams + 2)
    scored = _summed(counts, lambda a, b, at_home, n, goals: _spread(teams, a, b, at_home, goals), len(x))
    value, slope, diagonal = _slope(counts, x, teams, scored)
    # rounding of long sums limits how small the gradient can get
    tol = max(tol, 1e-15 * float(diagonal[-2]) * math.sqrt(len(x)))
    while (size := float(np.linalg.norm(slope))) > tol:
        log.info("gradient %s", size)
        step = _newton_step(counts, x, teams, slope, diagonal, max(tol / 4, size * min(0.1, size / 100)))
        rate = 1.0
        while True:
            tried = x + rate * step
            found = _slope(counts, tried, teams, scored)
            # close to the solution only the gradient tells whether a step helps
            if found[0] <= value + 1e-4 * rate * (slope @ step) or np.linalg.norm(found[1]) < size / 2 or rate < 1e-6:
                break
            rate /= 2
        if rate < 1e-6:
            break
        x, (value, slope, diagonal) = tried, found
    return x
