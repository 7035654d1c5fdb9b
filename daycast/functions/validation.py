"""Validation rules for reports: a status and the first failing check."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(x: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return (
        x.isNotNull()
        & ~F.isnan(x)
        & (x != F.lit(float("inf")))
        & (x != F.lit(float("-inf")))
    )


def strip_spaces(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is not true, or null if all pass.

    Each check is ``(reason, passes)``; a null ``passes`` counts as a failure.
    """
    out = F.lit(None).cast("string")
    for reason, passes in reversed(checks):
        out = F.when(~F.coalesce(passes, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def report_checks(
    station: Column, date: Column, degrees: Column, raining: Column, strip: bool
) -> list[tuple[str, Column]]:
    """The checks a publishable report passes, in the order they are reported."""
    name = strip_spaces(station) if strip else station
    return [
        ("station", station.isNotNull() & (F.length(name) > 0)),
        ("date", date.isNotNull()),
        ("degrees", is_finite(degrees)),
        ("raining", raining.isin(0, 1)),
    ]


def is_publishable(station: Column, date: Column, degrees: Column, raining: Column) -> Column:
    """A report that can be published: station and date set, finite degrees, 0/1 rain."""
    return (
        station.isNotNull()
        & date.isNotNull()
        & is_finite(degrees)
        & F.coalesce(raining.isin(0, 1), F.lit(False))
    )
