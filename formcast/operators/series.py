"""Regular daily series: calendar gap fill, rolling sums and EWMAs.

All operators here partition by ``athlete_id`` and order by day, so they run
after one shuffle on the athlete. The rows per athlete are calendar days, not
activities, which bounds every window partition by the length of the history
(about 3,650 rows for a decade) however many activities an account logs.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame

KEY = "athlete_id"
#: So many activities, and the calendars they lie in, fit well into the memory of one task.
ROWS_PER_TASK = 100_000


def spread_athletes(rows: DataFrame, source: DataFrame, key: str = KEY) -> DataFrame:
    """``rows`` with each athlete's in one partition, and as many partitions as the size of ``source`` asks for.

    Shuffled rows are few and small, but calendars and windows make many wide
    ones of them in the same task, which Spark can't know when it merges small
    partitions. ``source`` is what the rows come from, best as stored, as it is
    counted. With little data the rows stay as they are, and Spark decides.
    """
    needed = source.count() // ROWS_PER_TASK + 1
    return rows.repartition(needed, key) if needed > rows.sparkSession.sparkContext.defaultParallelism else rows


def fill_calendar(daily: DataFrame, values: Mapping[str, float], key: str = KEY) -> DataFrame:
    """One row per day from each athlete's first to last day, gaps filled.

    ``daily`` has one row per ``(key, date)``. Days without a row get the fill
    value given for each column of ``values``. The gaps are found with ``lead``
    and expanded with ``sequence``, so no calendar table and no join are needed.
    """
    with_next = daily.selectExpr(
        f"`{key}`",
        "`date` AS _row_date",
        *[f"`{c}`" for c in values],
        f"coalesce(date_sub(lead(`date`) OVER (PARTITION BY `{key}` ORDER BY `date`), 1), `date`) AS _last_day",
    )
    expanded = with_next.selectExpr("*", "explode(sequence(_row_date, _last_day)) AS `date`")
    return expanded.selectExpr(
        f"`{key}`",
        "`date`",
        *[f"CASE WHEN `date` = _row_date THEN `{c}` ELSE {float(fill)!r}D END AS `{c}`" for c, fill in values.items()],
    )


def add_day_index(series: DataFrame, key: str = KEY, name: str = "t") -> DataFrame:
    """Day number from 0 within each athlete's gap-free series."""
    return series.selectExpr("*", f"CAST(row_number() OVER (PARTITION BY `{key}` ORDER BY `date`) - 1 AS INT) AS `{name}`")


def rolling_sum_sql(value: str, days: int, key: str = KEY, t: str = "t") -> str:
    """SQL text: sum of ``value`` over the ``days`` days ending each day, NULL until a full window.

    The series must be gap-free, so ``days`` rows are ``days`` calendar days. The
    window is ordered by date like the day index, so both share one sort.
    """
    frame = f"OVER (PARTITION BY `{key}` ORDER BY `date` ROWS BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN `{t}` >= {days - 1} THEN sum(`{value}`) {frame} END"


def add_rolling_sum(series: DataFrame, value: str, days: int, name: str, key: str = KEY, t: str = "t") -> DataFrame:
    """Add ``name``: see :func:`rolling_sum_sql`."""
    return series.selectExpr("*", f"{rolling_sum_sql(value, days, key, t)} AS `{name}`")


def _block_days(taus: list[float]) -> dict[float, int]:
    """Block length per time constant for the blockwise EWMA.

    A block of ``B`` days keeps the growth factor exp(B / tau) far from double
    overflow, while the terms older than one block weigh at most exp(-40),
    which is below double precision. Taus whose ranges allow it share a block
    length, which lets them share one window.
    """
    common = math.ceil(40 * max(taus))
    if common / min(taus) <= 600:
        return {tau: common for tau in taus}
    return {tau: math.ceil(40 * tau) for tau in taus}


def add_ewma(series: DataFrame, value: str, outputs: Mapping[str, float], key: str = KEY, t: str = "t") -> DataFrame:
    """Exponentially weighted means seeded with the first value.

    For each ``name -> tau`` in ``outputs``: ``y_0 = x_0`` and
    ``y_t = (1 - a) * y_(t-1) + a * x_t`` with ``a = 1 - exp(-1 / tau)``; ``t``
    is the day index of a gap-free series.

    A window cannot feed on its own previous output, so the recurrence is
    evaluated in closed form, ``y_t = sum_s u_s * exp(-(t - s) / tau)`` with
    ``u_0 = x_0`` and ``u_s = a * x_s``. To keep the exponentials bounded, days
    are cut into blocks of ``B`` days: inside a block a running sum of
    ``u * exp(j / tau)`` (``j`` the day within the block) is kept, and the whole
    previous block is added with weight ``exp(-B / tau)``. Older blocks weigh
    less than exp(-40) and are left out. Every step is a built-in windowed sum.
    """
    taus = sorted(set(outputs.values()))
    blocks = _block_days(taus)
    out = series
    for b in sorted(set(blocks.values())):
        blk, pos = f"_blk{b}", f"_pos{b}"
        names = [n for n, tau in outputs.items() if blocks[tau] == b]
        scaled = []
        for name in names:
            tau = float(outputs[name])
            alpha = 1.0 - math.exp(-1.0 / tau)
            u = f"CASE WHEN `{t}` = 0 THEN `{value}` ELSE {alpha!r}D * `{value}` END"
            scaled.append(f"({u}) * exp(CAST(pmod(`{t}`, {b}) AS DOUBLE) / {tau!r}D) AS `_v_{name}`")
        out = out.selectExpr("*", f"CAST(floor(`{t}` / {b}) AS INT) AS `{blk}`", f"pmod(`{t}`, {b}) AS `{pos}`", *scaled)
        within = f"OVER (PARTITION BY `{key}`, `{blk}` ORDER BY `date` ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
        previous = f"OVER (PARTITION BY `{key}` ORDER BY `{blk}` RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
        ys = []
        for name in names:
            tau = float(outputs[name])
            decay = math.exp(-b / tau)
            ys.append(
                f"exp(-CAST(`{pos}` AS DOUBLE) / {tau!r}D) * (sum(`_v_{name}`) {within} "
                f"+ {decay!r}D * coalesce(sum(`_v_{name}`) {previous}, 0.0D)) AS `{name}`"
            )
        out = out.selectExpr("*", *ys).drop(blk, pos, *[f"_v_{n}" for n in names])
    return out
