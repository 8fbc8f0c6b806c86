"""Scalar column helpers: rounding, guarded division, finiteness tests and class names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.schema import PHISHING

_INF = float("inf")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: str | Column, decimals: int) -> Column:
    """Round a double half away from zero to ``decimals`` places, working in doubles.

    ``sign(x) * floor(|x| * 10^d + 0.5) / 10^d``; NULL, infinities and magnitudes too large to
    carry a fraction pass through unchanged, and -0.0 becomes 0.0.
    """
    x = col_of(c).cast("double")
    scale = float(10 ** decimals)
    scaled = F.abs(x) * F.lit(scale)
    rounded = F.signum(x) * F.floor(scaled + F.lit(0.5)).cast("double") / F.lit(scale) + F.lit(0.0)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(
        (F.abs(x) == F.lit(_INF)) | (scaled >= F.lit(1e15)), x
    ).otherwise(rounded)


def is_finite(c: str | Column) -> Column:
    """True for a present, finite value (NaN counts as missing)."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def is_infinite(c: str | Column) -> Column:
    x = col_of(c)
    return x.isNotNull() & (F.abs(x) == F.lit(_INF))


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when the denominator is zero or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, 0 when the denominator is zero (the metric convention for empty classes)."""
    return F.coalesce(safe_divide(num, den), F.lit(0.0))


def label_name(c: str | Column = "label") -> Column:
    """'Phishing' for label 1, 'Benign' for anything else, NULL included."""
    return F.when(col_of(c) == F.lit(PHISHING), F.lit("Phishing")).otherwise(F.lit("Benign"))
