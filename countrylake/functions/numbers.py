"""Numeric expressions: exact rounding and NaN handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles are rounded on their shortest decimal form through this exact type.
# 18 fractional digits hold every digit a double prints below 1e19.
EXACT_DECIMAL = "decimal(38,18)"
# At or above this magnitude every double is an integer, so rounding is a no-op.
_INTEGRAL_MAGNITUDE = 1e19


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round to ``scale`` places on the exact decimal value, halves away from zero.

    ``2.5`` gives ``3``, ``-2.5`` gives ``-3`` and ``1.005`` to two places gives
    ``1.01``, which rounding the binary double would not.  NULL stays NULL and
    NaN stays NaN; the result is a double.
    """
    x = _col(c)
    rounded = F.round(x.cast(EXACT_DECIMAL), scale).cast("double")
    return (
        F.when(F.isnan(x), F.lit(float("nan")))
        .when(F.abs(x) >= _INTEGRAL_MAGNITUDE, x)
        .otherwise(rounded)
    )


def nan_to_null(c: Column | str) -> Column:
    """Replace NaN with NULL; every other value, zero included, is unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def nan_to_zero(c: Column | str) -> Column:
    """Replace NaN with 0.0 while NULL stays NULL."""
    return F.nanvl(_col(c), F.lit(0.0))


def coalesce_name(alias: Column | str, name: Column | str) -> Column:
    """The alias when there is one, else the canonical name."""
    return F.coalesce(_col(alias), _col(name))
