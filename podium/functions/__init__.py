"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space in the Unicode sense (Java's \s under (?U)).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def clean_name(c: str | Column) -> Column:
    """Trimmed of Unicode white space, then lower-cased."""
    return F.lower(strip_unicode(c))


def strip_suffix(c: str | Column) -> Column:
    """Clean name of the text before the first ``(``: ``' Ana ROSSI (Team X) '`` -> ``'ana rossi'``."""
    return clean_name(F.substring_index(col_(c), "(", 1))


def is_blank(c: str | Column) -> Column:
    """True for a string that is empty or only Unicode white space."""
    return F.regexp_like(col_(c), F.lit(r"(?U)^\s*$"))


def average_speed(km: str | Column, seconds: str | Column) -> Column:
    """km / (seconds / 3600); null unless seconds is above 0 (never infinite)."""
    secs = col_(seconds)
    return F.when(secs > 0, col_(km) / (secs / F.lit(3600.0)))


def safe_ratio(num: Column, den: Column, default: Column | float | None = None) -> Column:
    """num / den when den > 0, else ``default`` (null when not given)."""
    expr = F.when(den > 0, num / den)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def round_half_even(c: str | Column, places: int) -> Column:
    """Round half to even at ``places`` decimals, like NumPy; null stays null.

    Spark's ``round`` rounds half up and ``bround`` works on the decimal
    expansion, so ``rint`` on the scaled double is used; adding 0.0 clears a
    negative zero.
    """
    scale = float(10**places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; a null stays null (``least``/``greatest`` would skip it)."""
    x = col_(c)
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def outcome_label(home: str | Column, away: str | Column) -> Column:
    """0 home win, 1 draw, 2 away win; null when a score is missing."""
    h, a = col_(home), col_(away)
    return (
        F.when(h.isNull() | a.isNull(), F.lit(None).cast("int"))
        .when(h > a, F.lit(0))
        .when(h == a, F.lit(1))
        .otherwise(F.lit(2))
    )


def outcome_name(label: str | Column) -> Column:
    """Text of an outcome code: 'Home Win', 'Draw', 'Away Win'."""
    lab = col_(label)
    return (
        F.when(lab == 0, F.lit("Home Win"))
        .when(lab == 1, F.lit("Draw"))
        .when(lab == 2, F.lit("Away Win"))
    )


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (null counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def expected_score(r_a: Column, r_b: Column) -> Column:
    """Elo expectation of side a: 1 / (1 + 10^((r_b - r_a) / 400))."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (r_b - r_a) / F.lit(400.0)))


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible value in [0, 1) from the key columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[col_(c) for c in cols])
    # Keep 53 bits so that the double is exact, then scale to [0, 1).
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2**53))
