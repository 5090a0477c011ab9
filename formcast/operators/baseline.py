"""Personal baselines over an athlete's previous check-ins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formcast.config import COMPONENTS, DEFAULT_CONFIG, ModelConfig
from formcast.functions.numeric import nan_to_null_sql, weighted_mean_sql


def add_baseline_zscores(
    checkins: DataFrame,
    cfg: ModelConfig = DEFAULT_CONFIG,
    components: Sequence[str] = COMPONENTS,
    key: str = "athlete_id",
    observed: str = "true",
) -> DataFrame:
    """Add ``z_<component>``: each answer against the athlete's previous rows.

    The baseline is the ``baseline_rows`` rows before the current one in date
    order (rows, not days: skipped days do not count, NULL answers take slots),
    never the current row. With fewer than ``baseline_min_values`` non-null
    values z is NULL; when all of them are equal z is 0, even for a NULL answer;
    otherwise z = (x - mean) / sample sd, NULL for a NULL answer.

    ``observed`` is a SQL condition on the rows whose values count towards the
    minimum; the values of all rows enter mean and deviation.

    Every row's count, mean and squared deviations come from those of shorter
    stretches of rows (see :func:`_past_moments`), so a row's cost grows with the
    logarithm of the baseline's length. All steps need the same sorted rows.
    """
    found = [c for c in components if c in checkins.columns]
    if not found:
        return checkins
    x = {c: nan_to_null_sql(f"CAST(`{c}` AS DOUBLE)") for c in found}
    past = _past_moments(checkins, [(x[c], observed) for c in found], cfg.baseline_rows, f"PARTITION BY `{key}` ORDER BY `date`")
    zs = [
        f"CASE WHEN _past.{'n' if observed == 'true' else 's'}{i} < {cfg.baseline_min_values} THEN CAST(NULL AS DOUBLE) WHEN _past.q{i} = 0 THEN 0.0D "
        f"ELSE ({x[c]} - _past.t{i} / _past.n{i}) / sqrt(_past.q{i} / (_past.n{i} - 1)) END AS `z_{c}`"
        for i, c in enumerate(found)
    ]
    return past.selectExpr(*[f"`{c}`" for c in checkins.columns], *zs)


def _past_moments(rows: DataFrame, values: Sequence[tuple[str, str]], width: int, order: str) -> DataFrame:
    """Add ``_past``: moments of each value over the ``width`` rows before the current one.

    ``values`` are SQL expressions and the conditions on which they count as seen.
    For value i the struct has the number of non-null values ``n{i}``, their
    sum ``t{i}``, exact for whole numbers, and mean ``m{i}``, the sum of squared
    deviations ``q{i}``, which is 0 only if all values are equal, and the number of
    values seen ``s{i}`` if that may differ. Stretches of 1, 2, 4, ... rows are
    merged from two halves, and those that make up ``width`` with each other.
    """
    fields = "ntmqs" if any(seen != "true" for _, seen in values) else "ntmq"

    def state(parts: Sequence[Sequence[str]]) -> str:
        return "named_struct(" + ", ".join(f"'{f}{i}', {v}" for i, part in enumerate(parts) for f, v in zip(fields, part)) + ")"

    none = state([["0.0D"] * len(fields)] * len(values))

    def merged(a: str, b: str) -> str:
        parts = []
        for i in range(len(values)):
            n, apart = f"({a}.n{i} + {b}.n{i})", f"({b}.m{i} - {a}.m{i})"
            share = f"({b}.n{i} / greatest({n}, 1.0D))"
            parts.append((n, f"{a}.t{i} + {b}.t{i}", f"{a}.m{i} + {apart} * {share}", f"{a}.q{i} + {b}.q{i} + {apart} * {apart} * {a}.n{i} * {share}", f"{a}.s{i} + {b}.s{i}"))
        return state(parts)

    def before(name: str, back: int) -> str:
        return f"lag({name}, {back}, {none}) OVER ({order})"

    kept = [f"`{c}`" for c in rows.columns]
    one = [
        (f"CASE WHEN {x} IS NULL THEN 0.0D ELSE 1.0D END", f"coalesce({x}, 0.0D)", f"coalesce({x}, 0.0D)", "0.0D", f"CASE WHEN {x} IS NOT NULL AND {seen} THEN 1.0D ELSE 0.0D END")
        for x, seen in values
    ]
    rows, length, done = rows.selectExpr(*kept, f"{state(one)} AS _stretch"), 1, 0
    while 2 * length <= width:
        # ``_past`` covers the last ``done`` rows, ``_stretch`` the last ``length``. What a step needs of
        # earlier rows is fetched in one pass over the window.
        had, fetched, past = ["_past"] if done else [], [f"{before('_stretch', length)} AS _other"], []
        if width & length:
            if done:
                fetched.append(f"{before('_stretch', done)} AS _more")
            past = [f"{merged('_past', '_more') if done else '_stretch'} AS _past"]
            done += length
        rows = rows.selectExpr(*kept, "_stretch", *had, *fetched).selectExpr(*kept, f"{merged('_stretch', '_other')} AS _stretch", *(past or had))
        length *= 2
    if not done:
        return rows.selectExpr(*kept, f"{before('_stretch', 1)} AS _past")
    rows = rows.selectExpr(*kept, f"{before('_past', 1)} AS _past", f"{before('_stretch', done + 1)} AS _more")
    return rows.selectExpr(*kept, f"{merged('_past', '_more')} AS _past")


def composite_z_sql(cfg: ModelConfig = DEFAULT_CONFIG, components: Sequence[str] = COMPONENTS) -> tuple[str, str]:
    """``(composite_z, n_z)`` as SQL text: weighted mean of the non-null z-scores and their count."""
    return weighted_mean_sql([(f"`z_{c}`", cfg.weights[c]) for c in components])


def composite_z(cfg: ModelConfig = DEFAULT_CONFIG, components: Sequence[str] = COMPONENTS):
    """``(composite_z, n_z)`` as Columns."""
    mean, n = composite_z_sql(cfg, components)
    return F.expr(mean), F.expr(n)
