"""Exact rational arithmetic for results that are rounded or truncated.

Published values are decimals, so their means and ratios often fall exactly on a rounding boundary. Floating-point
error shifts them off it (32.3 thousand persons become 32299), and Spark's decimal division rounds early.
:class:`ExactFraction` avoids both problems by storing an integer numerator and denominator.

Products, quotients and differences stay exact at any number of digits. See ``pooled`` for means of fractions,
whose common denominator is unbounded.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from labourpanel.functions.wholes import BIG_INTEGER_TYPE, BigInteger

# Decimal scale used for floating-point input.
FLOAT_PLACES = 9


def decimal_places(data_type: DataType) -> int:
    if isinstance(data_type, DecimalType):
        return data_type.scale
    return 0 if isinstance(data_type, IntegralType) else FLOAT_PLACES


@dataclass(frozen=True)
class ExactFraction:
    """The fraction ``top / bottom`` and its double approximation. Null inputs and division by zero give null."""

    top: BigInteger
    bottom: BigInteger
    approx: Column

    @classmethod
    def fraction(cls, numer: Column, denom: Column) -> ExactFraction:
        numer = numer.try_cast(BIG_INTEGER_TYPE)
        denom = denom.try_cast(BIG_INTEGER_TYPE)
        return cls(
            BigInteger(numer),
            BigInteger(denom),
            F.try_divide(numer.cast("double"), denom.cast("double")),
        )

    @classmethod
    def quotient(cls, total: Column, count: Column, scale: int) -> ExactFraction:
        """Return ``total / count``, where ``total`` has at most ``scale`` decimal places."""
        scale_factor = F.lit(10**scale)
        return cls.fraction(
            total * scale_factor, count.cast(BIG_INTEGER_TYPE) * scale_factor
        )

    @classmethod
    def whole(cls, number: Column | int) -> ExactFraction:
        number = F.lit(number)
        return cls(
            BigInteger(number.cast(BIG_INTEGER_TYPE)),
            BigInteger(F.lit(1)),
            number.cast("double"),
        )

    @classmethod
    def of(cls, df: DataFrame, name: str) -> ExactFraction:
        """Build a fraction from a numeric column of ``df``, or a struct column created by :meth:`pack`."""
        data_type = df.schema[name].dataType
        if isinstance(data_type, StructType):
            return cls.unpack(name)
        return cls.quotient(F.col(name), F.lit(1), decimal_places(data_type))

    @classmethod
    def unpack(cls, name: str) -> ExactFraction:
        return cls(
            BigInteger.unpack(f"{name}.top"),
            BigInteger.unpack(f"{name}.bottom"),
            F.col(f"{name}.approx"),
        )

    def pack(self) -> Column:
        """Pack the fraction into one struct column that can pass through joins and windows."""
        return F.struct(
            self.approx.alias("approx"),
            *self.top.fields("top"),
            *self.bottom.fields("bottom"),
        )

    def __sub__(self, other: ExactFraction | int) -> ExactFraction:
        other = _as_roundable(other)
        numer = self.top * other.bottom - other.top * self.bottom
        return ExactFraction(
            numer, self.bottom * other.bottom, self.approx - other.approx
        )

    def __mul__(self, other: ExactFraction | int) -> ExactFraction:
        other = _as_roundable(other)
        return ExactFraction(
            self.top * other.top, self.bottom * other.bottom, self.approx * other.approx
        )

    def __truediv__(self, other: ExactFraction | int) -> ExactFraction:
        other = _as_roundable(other)
        return ExactFraction(
            self.top * other.bottom,
            self.bottom * other.top,
            F.try_divide(self.approx, other.approx),
        )

    def stand_in(self, scale: int) -> Column:
        """Return a double that rounds and truncates the same way as the exact value times ``10^scale``.

        Find the nearest multiple of 0.5 in floating point, then compare the exact value with it by cross-multiplying,
        which avoids slow decimal division. Fall back to arbitrary-precision arithmetic if the products overflow.
        """
        numer = self.top * BigInteger(F.lit(2 * 10**scale))
        denom = self.bottom.value.cast("double")

        def compute_residual(halves: Column) -> BigInteger:
            # A double that overflows bigint has no fractional part to round.
            return (
                numer
                - BigInteger(
                    F.coalesce(halves.try_cast("bigint"), F.lit(0)).cast(
                        BIG_INTEGER_TYPE
                    )
                )
                * self.bottom
            )

        halves = F.rint(F.try_divide(numer.value.cast("double"), denom))
        decimal_result = (
            halves / 2
            + F.signum(compute_residual(halves).value.cast("double") * denom) / 4
        )
        approx_halves = F.rint(self.approx * (2 * 10**scale))
        fallback_result = (
            approx_halves / 2
            + (compute_residual(approx_halves) * self.bottom).long_sign() / 4
        )
        return F.when(
            self.approx.isNotNull(), F.coalesce(decimal_result, fallback_result)
        )


class Roundable(Protocol):
    approx: Column

    def stand_in(self, scale: int) -> Column:
        """Return a double that rounds the same way as the exact value times ``10^scale``."""


RoundableOrName = Roundable | str
"""An exact value, or the name of a column containing a packed :class:`ExactFraction`."""


def _as_roundable(value: RoundableOrName | int) -> Roundable:
    if isinstance(value, int):
        return ExactFraction.whole(value)
    return ExactFraction.unpack(value) if isinstance(value, str) else value


def to_unrounded_double(value: RoundableOrName) -> Column:
    """Return the value's double approximation."""
    return _as_roundable(value).approx


def truncate(value: ExactFraction | str) -> Column:
    """Truncate the value toward zero, returning a bigint."""
    return _as_roundable(value).stand_in(0).cast("bigint")


def round_half_up(value: RoundableOrName, scale: int = 0) -> Column:
    """Round with ties away from zero, as SQL databases do. Never returns negative zero."""
    return F.round(_as_roundable(value).stand_in(scale)) / 10**scale + 0.0


def round_half_even(value: RoundableOrName, scale: int = 0) -> Column:
    """Round with ties to even (banker's rounding). Never returns negative zero."""
    return F.rint(_as_roundable(value).stand_in(scale)) / 10**scale + 0.0
