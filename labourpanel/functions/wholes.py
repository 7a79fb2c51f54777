"""Arbitrary-precision integers as column expressions.

Products and differences are computed with Spark's 38-digit decimals. Each result also tracks its operands, so that
only the rare rows that overflow need to be recomputed digit by digit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

BIG_INTEGER_TYPE = "decimal(38,0)"

# Stack-based arbitrary-precision arithmetic. Each number is an array of signed decimal digits, least significant first.
_DIGITS = "transform(regexp_extract_all(reverse(step), '[0-9]', 0), digit -> bigint(digit) * if(step LIKE '-%', -1, 1))"
_DIFFERENCE = "zip_with(stack[1], stack[0], (one, other) -> coalesce(one, 0L) - coalesce(other, 0L))"
_PRODUCT = """
    transform(sequence(0, size(stack[0]) + size(stack[1])), place -> aggregate(
        sequence(0, place), 0L, (total, at) -> total + coalesce(get(stack[0], at) * get(stack[1], place - at), 0L)))
"""
_PROPAGATE_CARRIES = f"""
    aggregate(
        if(step = '*', {_PRODUCT}, {_DIFFERENCE}),
        named_struct('digits', cast(array() AS array<bigint>), 'carry', 0L),
        (done, due) -> named_struct(
            'digits', concat(done.digits, array((done.carry + due) % 10)), 'carry', (done.carry + due) div 10),
        done -> concat(done.digits, array(done.carry)))
"""
_EVALUATE_POSTFIX_STEP = f"""
    (stack, step) -> if(
        step IN ('*', '-'), concat(array({_PROPAGATE_CARRIES}), slice(stack, 3, size(stack))), concat(array({_DIGITS}), stack))
"""
_LEADING_DIGIT = (
    "stack -> aggregate(stack[0], 0L, (lower, digit) -> if(digit = 0, lower, digit))"
)


@dataclass(frozen=True)
class BigInteger:
    """An integer ``value``, null if it exceeds 38 digits, and the postfix expression that computes it (``working``)."""

    value: Column
    working: tuple[Column | str, ...] = ()

    @classmethod
    def unpack(cls, name: str) -> BigInteger:
        return cls(
            F.col(name), (F.coalesce(f"{name}_working", F.col(name).cast("string")),)
        )

    def fields(self, name: str) -> tuple[Column, Column]:
        """Return the two struct fields that :meth:`unpack` reads. The second is null unless the value overflowed."""
        postfix_expr = (
            F.when(self.value.isNull(), self._spelled())
            if self.working
            else F.lit(None).cast("string")
        )
        return self.value.alias(name), postfix_expr.alias(f"{name}_working")

    def __mul__(self, other: BigInteger) -> BigInteger:
        return BigInteger(
            F.try_multiply(self.value, other.value),
            (*self._steps(), *other._steps(), "*"),
        )

    def __sub__(self, other: BigInteger) -> BigInteger:
        return BigInteger(
            F.try_subtract(self.value, other.value),
            (*self._steps(), *other._steps(), "-"),
        )

    def long_sign(self) -> Column:
        """Compute the sign with arbitrary precision, which is slow but cannot overflow. Operands must be non-null."""
        tokens = F.split(self._spelled(), " ")
        stack = F.expr("cast(array() AS array<array<bigint>>)")
        return F.signum(
            F.call_function(
                "aggregate",
                tokens,
                stack,
                F.expr(_EVALUATE_POSTFIX_STEP),
                F.expr(_LEADING_DIGIT),
            )
        )

    def _steps(self) -> tuple[Column | str, ...]:
        return self.working or (self.value,)

    def _spelled(self) -> Column:
        return F.concat_ws(" ", *map(F.lit, self._steps()))
