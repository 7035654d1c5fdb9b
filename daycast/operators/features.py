"""Day-offset joins and feature rows over keyed daily series.

A feature row holds a report of day D together with the same station's
readings of two neighbouring days. ``direction="future"`` takes D+1 and D+2,
``direction="past"`` takes D-1 and D-2. Both keep the established column
names ``prev1_*`` and ``prev2_*``, so existing feature tables and saved models
stay readable; the direction argument says which days they hold.

Two physical forms are offered:

* ``method="join"`` (default): inner equi-joins on (station, date). This is
  bag semantics: repeated reports multiply and rows without both neighbours
  drop out. Equi-join keys include the date, so a station that holds a large
  share of all rows is still spread over many tasks; AQE splits skewed join
  partitions further.
* ``method="window"``: ``lag``/``lead`` over each station's date order with a
  ``datediff`` guard, one shuffle instead of three. It is exact only when
  (station, date) is unique, so callers use it after a reduction to one report
  per day. A station's partition then holds at most one row per calendar day,
  which bounds its size by the date range, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daycast.functions.calendar import calendar_parts
from daycast.sources.schemas import FEATURE_ROW_COLUMNS

DIRECTIONS = {"future": 1, "past": -1}


def _sign(direction: str) -> int:
    try:
        return DIRECTIONS[direction]
    except KeyError:
        raise ValueError(f"direction must be one of {sorted(DIRECTIONS)}, got {direction!r}")


def shifted(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    values: Sequence[str],
    days: int,
    prefix: str,
) -> DataFrame:
    """Rows of ``df`` relabelled to the day ``days`` earlier, values renamed with ``prefix``.

    Joining a row of day D with this frame on (keys, date) attaches the values
    of day D + ``days``.
    """
    return df.select(
        *[F.col(k) for k in keys],
        F.date_sub(F.col(date), days).alias(date),
        *[F.col(v).alias(f"{prefix}{v}") for v in values],
    )


def day_offset_join(
    df: DataFrame,
    other: DataFrame | None = None,
    *,
    keys: Sequence[str] = ("station",),
    date: str = "date",
    values: Sequence[str] = ("degrees", "raining"),
    offset: int = 1,
    direction: str = "future",
    prefix: str | None = None,
) -> DataFrame:
    """Attach the values of the same key ``offset`` days away (inner join).

    ``other`` defaults to ``df`` itself. Rows whose neighbour day is missing
    are dropped; null keys and null dates never match.
    """
    other = df if other is None else other
    days = _sign(direction) * offset
    prefix = f"prev{offset}_" if prefix is None else prefix
    right = shifted(other, keys, date, values, days, prefix)
    return df.join(right, [*keys, date], "inner")


def feature_rows(
    reports: DataFrame,
    direction: str = "past",
    *,
    keys: Sequence[str] = ("station",),
    date: str = "date",
    values: Sequence[str] = ("degrees", "raining"),
    offsets: Sequence[int] = (1, 2),
    method: str = "join",
) -> DataFrame:
    """Calendar parts plus the readings ``offsets`` days away, one prefix per offset.

    Output columns: station, date, degrees, raining, year, month, day,
    prev1_degrees, prev1_raining, prev2_degrees, prev2_raining.
    """
    sign = _sign(direction)
    base = reports.select(*keys, date, *values).where(
        F.col(date).isNotNull() & F.col(keys[0]).isNotNull()
    )
    if method == "join":
        out = base.select("*", *calendar_parts(F.col(date)))
        for n in offsets:
            out = out.join(
                shifted(base, keys, date, values, sign * n, f"prev{n}_"), [*keys, date], "inner"
            )
    elif method == "window":
        w = Window.partitionBy(*keys).orderBy(date)
        step = F.lead if sign > 0 else F.lag
        out = base.select("*", *calendar_parts(F.col(date)))
        for n in offsets:
            near = step(F.col(date), n).over(w)
            out = out.withColumn(f"_d{n}", near)
            for v in values:
                out = out.withColumn(f"prev{n}_{v}", step(F.col(v), n).over(w))
        cond = F.lit(True)
        for n in offsets:
            cond = cond & (F.abs(F.datediff(F.col(f"_d{n}"), F.col(date))) == n)
        out = out.where(cond).drop(*[f"_d{n}" for n in offsets])
    else:
        raise ValueError(f"method must be 'join' or 'window', got {method!r}")
    cols = [c for c in FEATURE_ROW_COLUMNS if c in out.columns]
    return out.select(*cols) if list(keys) == ["station"] else out


def usable_features(
    rows: DataFrame, feature_cols: Sequence[str], label: str | None = None
) -> DataFrame:
    """Rows whose features are all non-null and not NaN (and label is 0 or 1)."""
    dtypes = dict(rows.dtypes)
    cond = F.lit(True)
    for c in feature_cols:
        cond = cond & F.col(c).isNotNull()
        if dtypes.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
    if label is not None:
        cond = cond & F.col(label).isin(0, 1)
    return rows.where(cond)
