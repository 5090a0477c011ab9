"""Null-aware numeric column expressions.

Each helper has a SQL-text form (``*_sql``, taking and returning SQL
expression text) and a Column form. Jobs compose the SQL text and turn it into
a Column once: a large expression then costs one call into the JVM instead of
one per node, which keeps plan building fast. Everything is a built-in Spark
expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_sql(v: float) -> str:
    """A double literal in SQL text (exact: ``repr`` round-trips)."""
    return f"CAST({float(v)!r} AS DOUBLE)"


def nan_to_null_sql(x: str) -> str:
    return f"nanvl({x}, CAST(NULL AS DOUBLE))"


def clip_sql(x: str, lo: float, hi: float) -> str:
    """Clamp to [lo, hi], keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    return f"CASE WHEN ({x}) IS NULL THEN CAST(NULL AS DOUBLE) ELSE least(greatest({x}, {lit_sql(lo)}), {lit_sql(hi)}) END"


def round_tenth_sql(x: str) -> str:
    """Round to one decimal on the exact binary value, ties to even.

    This is the behaviour of Python's ``round(x, 1)``: 50.15 is stored as
    50.1499999... and becomes 50.1, while 56.25 is an exact tie and becomes 56.2.
    Neither ``round`` nor ``bround`` does this (both round the shortest decimal
    text), but the JVM's DecimalFormat does, and ``format_number`` uses it.
    """
    return f"CAST(format_number({x}, '0.0') AS DOUBLE)"


def snap_to_zero_sql(x: str, tolerance: float) -> str:
    return f"CASE WHEN abs({x}) < {lit_sql(tolerance)} THEN 0.0D ELSE {x} END"


def weighted_mean_sql(terms: Sequence[tuple[str, float]]) -> tuple[str, str]:
    """Null-aware weighted mean of ``(value, weight)`` pairs: ``(mean, n_present)``.

    Missing values drop out of both the numerator and the denominator, so the
    weights renormalise over the values present; the mean is NULL when none is
    present. Terms are added in the given order, which keeps floating-point sums
    reproducible.
    """
    num = " + ".join(f"coalesce(({v}) * {lit_sql(w)}, 0.0D)" for v, w in terms)
    den = " + ".join(f"CASE WHEN ({v}) IS NULL THEN 0.0D ELSE {lit_sql(w)} END" for v, w in terms)
    n = " + ".join(f"CASE WHEN ({v}) IS NULL THEN 0 ELSE 1 END" for v, _ in terms)
    return f"CASE WHEN ({n}) > 0 THEN ({num}) / ({den}) END", f"({n})"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi], keeping NULL as NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def round_tenth(c: Column) -> Column:
    """Python's ``round(x, 1)`` (see :func:`round_tenth_sql`)."""
    return F.call_function("format_number", c, F.lit("0.0")).cast("double")


def round_tenth_scaled(c: Column) -> Column:
    """Ten times the value rounded to the nearest integer, halves to even, over ten.

    This is NumPy's ``round(x, 1)``, used for display tables of the load series.
    """
    return F.rint(c * F.lit(10.0)) / F.lit(10.0)


def snap_to_zero(c: Column, tolerance: float) -> Column:
    """Values within ``tolerance`` of zero become exactly zero."""
    return F.when(F.abs(c) < F.lit(tolerance), F.lit(0.0)).otherwise(c)


def weighted_mean(terms: Sequence[tuple[Column, float]]) -> tuple[Column, Column, Column]:
    """Column form of :func:`weighted_mean_sql`: ``(mean, weight_sum, n_present)``."""
    num = None
    den = None
    n = None
    for value, weight in terms:
        present = value.isNotNull()
        t_num = F.coalesce(value * F.lit(weight), F.lit(0.0))
        t_den = F.when(present, F.lit(weight)).otherwise(F.lit(0.0))
        t_n = present.cast("int")
        num = t_num if num is None else num + t_num
        den = t_den if den is None else den + t_den
        n = t_n if n is None else n + t_n
    mean = F.when(n > 0, num / den)
    return mean, den, n


def pearson_from_regr(x: Column, y: Column) -> Column:
    """Pearson r over the rows where both x and y are non-null, as an aggregate.

    NULL when fewer than two pairs exist or when either side is constant over
    them. Built from the ``regr_*`` aggregates, which skip incomplete pairs, so a
    constant column never raises a division error.
    """
    sxx = F.call_function("regr_sxx", y, x)
    syy = F.call_function("regr_syy", y, x)
    sxy = F.call_function("regr_sxy", y, x)
    n = F.call_function("regr_count", y, x)
    return F.when(
        (n >= 2) & (sxx > 0) & (syy > 0),
        sxy / F.sqrt(sxx * syy),
    )
