"""Numeric functions for exact division, null-safe addition, and binning."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, greatest, least, lit, when


class Band(NamedTuple):
    """A labelled range with inclusive bounds. There is no upper bound if `high` is None."""

    label: str
    low: int
    high: int | None = None


def whole_quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero. Spark's `/` would return a double."""
    return call_function("div", dividend, divisor)


def rounded_ratio(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Divide two integers and return a `decimal(precision, scale)`, rounding half away from zero.

    The quotient is truncated to `scale` + 1 decimal places before rounding, which avoids both
    double rounding and floating-point conversion.
    """
    scale_factor = 10 ** (scale + 1)
    scaled_quotient = whole_quotient(
        dividend.cast("decimal(20,0)") * scale_factor, divisor.cast("decimal(20,0)")
    )
    return (scaled_quotient.cast("decimal(20,0)") / scale_factor).cast(
        f"decimal({precision},{scale})"
    )


def add_ignore_nulls(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like `sum`. Return null only if both are null."""
    return coalesce(left + right, left, right)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`]. Unlike `least` and `greatest`, this preserves nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def band_label(value: Column, bands: Sequence[Band]) -> Column:
    """Return the label of the first band that contains `value`, or null if none does."""
    labels = [
        when(value >= low if high is None else value.between(low, high), label)
        for label, low, high in bands
    ]
    return coalesce(*labels)
