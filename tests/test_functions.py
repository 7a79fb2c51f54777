import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labourpanel.functions import parsing
from labourpanel.functions.exact import (
    ExactFraction,
    round_half_even,
    round_half_up,
    truncate,
)
from labourpanel.functions.student import critical_t, two_sided_p
from labourpanel.functions.units import annualise, thousands_to_count, share_to_count
from labourpanel.functions.verdicts import direction, format_metric, is_significant
from labourpanel.operators.windows import index_vs_mean
from tests.support import create_dataframe, collect_tuples

FRACTIONS_SCHEMA = "top decimal(38,0), bottom decimal(38,0)"


def fraction() -> ExactFraction:
    return ExactFraction.fraction(F.col("top"), F.col("bottom"))


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return (
        math.copysign(math.floor(abs(value) * 10**places + Fraction(1, 2)), value)
        / 10**places
    )


# Multiples of 0.005 with large denominators, either exact or offset by less than double precision can represent.
NEAR_TIES = st.builds(
    lambda half_cents, scale, offset: (half_cents * scale + offset, 200 * scale),
    st.integers(-(10**9), 10**9),
    st.integers(-(10**20), 10**20).filter(bool),
    st.integers(-1, 1),
)


@hypothesis_settings(max_examples=8, deadline=None, database=None)
@given(pairs=st.lists(NEAR_TIES, min_size=30, max_size=60))
def test_rounding_matches_rational_arithmetic(spark, pairs):
    rng = random.Random(0)
    pairs = pairs + [(rng.randint(-999, 999), rng.randint(1, 400)) for _ in range(500)]
    rounded_df = create_dataframe(spark, FRACTIONS_SCHEMA, pairs).select(
        round_half_up(fraction(), 2).alias("away"),
        round_half_even(fraction(), 2).alias("even"),
        truncate(fraction()),
    )
    values = [Fraction(*pair) for pair in pairs]
    assert collect_tuples(rounded_df) == [
        (round_half_away_from_zero(value, 2), float(round(value, 2)), int(value))
        for value in values
    ]


def test_nulls_and_zero_divisors_return_null(spark):
    df = create_dataframe(spark, FRACTIONS_SCHEMA, [(1, 0), (None, 3), (3, None)])
    reciprocal = ExactFraction.whole(1) / fraction()
    assert (
        collect_tuples(df.select(round_half_up(fraction()), truncate(reciprocal)))
        == [(None, None)] * 3
    )


def test_rounding_detects_ties_beyond_38_digits(spark):
    df = create_dataframe(spark, FRACTIONS_SCHEMA, [(35 * 10**30, 100 * 10**30)])
    square = fraction() * fraction()
    assert collect_tuples(
        df.select(round_half_up(square, 3), round_half_even(square, 3))
    ) == [(0.123, 0.122)]


def test_rounding_matches_rational_arithmetic_beyond_38_digits(spark):
    rng = random.Random(0)
    scales = (rng.choice([-1, 1]) * rng.randint(10**25, 10**31) for _ in range(45))
    pairs = [
        (rng.randint(-(10**6), 10**6) * scale + n % 3 - 1, 200 * scale)
        for n, scale in enumerate(scales)
    ]
    pairs += [(7 * 10**33 - 1, 10**33), (-7 * 10**33 + 1, 10**33), (7 * 10**33, 10**33)]
    squared_df = create_dataframe(spark, FRACTIONS_SCHEMA, pairs).withColumn(
        "square", (fraction() * fraction()).pack()
    )
    exact_value = ExactFraction.unpack("square") / fraction() - 3
    rounded_df = squared_df.select(
        round_half_up(exact_value, 2).alias("away"),
        round_half_even(exact_value, 2).alias("even"),
        truncate(exact_value),
    )
    values = [Fraction(*pair) - 3 for pair in pairs]
    assert collect_tuples(rounded_df) == [
        (round_half_away_from_zero(value, 2), float(round(value, 2)), int(value))
        for value in values
    ]


def test_doubles_are_converted_using_their_decimal_representation(spark):
    df = create_dataframe(spark, "x double", [(2.675,), (8.345,), (0.125,)])
    exact_value = ExactFraction.of(df, "x")
    rounded_df = df.select(
        round_half_up(exact_value, 2), round_half_even(exact_value, 2)
    )
    assert collect_tuples(rounded_df) == [(2.68, 2.68), (8.35, 8.34), (0.13, 0.12)]


def generate_near_tie_fractions(
    rng: random.Random, offset: int
) -> list[tuple[int, int]]:
    """Generate means of 1 to 200 values whose own mean is a rounding tie, or as near one as the denominators allow."""
    primes = rng.sample(
        [n for n in range(3, 201) if all(n % d for d in range(2, n))],
        rng.randint(1, 30),
    )
    pairs = [
        (offset * pow(math.prod(primes) // prime, -1, prime), prime) for prime in primes
    ]
    for denominator in (rng.randint(1, 200) for _ in range(3)):
        numerator = rng.randint(-(10**9), 10**9)
        pairs += [(numerator, denominator), (denominator - numerator, denominator)]
    rounded_sum = round(sum(Fraction(*pair) for pair in pairs))
    return [
        *pairs,
        ((len(pairs) + 1) * (2 * rng.randint(-5, 5) + 1) - 2 * rounded_sum, 2),
    ]


def test_lenient_and_strict_parsing(spark):
    # Synthetic inputs, mapped to the expected lenient number, lenient year, strict year and strict number check.
    cases = {
        "2015": (2015, 2015, 2015, True),
        " 2016 ": (2016, 2016, None, False),
        "2015.0": (2015, 2015, None, True),
        "-8.5": (-8.5, None, None, True),
        "-": (None, None, None, True),
        "2015\n": (None, None, None, False),
        "٢٠١٥": (None, None, None, False),
        "1234567890123": (None, None, None, False),
        "1.0000000": (None, None, None, False),
        "NaN": (None, None, None, False),
        "3,5": (None, None, None, False),
        "+1": (None, None, None, False),
        None: (None, None, None, False),
    }
    parsers = (
        parsing.coerce_number,
        parsing.coerce_year,
        parsing.strict_year,
        parsing.is_strict_number,
    )
    df = create_dataframe(spark, "text string", [(text,) for text in cases])
    assert collect_tuples(
        df.select(*(parse(F.col("text")) for parse in parsers))
    ) == list(cases.values())


def test_unit_conversions(spark):
    rows = [(36.94, "USD_hourly"), (32.3, "NOK_monthly"), (1, "NOK_weekly")]
    wages_df = create_dataframe(spark, "wage decimal(12,2), unit string", rows)
    wage = ExactFraction.of(wages_df, "wage")
    converted_df = wages_df.select(
        round_half_even(annualise(wage, F.col("unit"))), thousands_to_count(wage)
    )
    assert collect_tuples(converted_df) == [(76835, 36940), (388, 32300), (None, 1000)]
    assert collect_tuples(
        spark.range(1).select(share_to_count(F.lit(2600), F.lit(9.7)))
    ) == [(252199,)]


def test_format_metric_rounds_half_even_and_avoids_negative_zero(spark):
    df = create_dataframe(
        spark,
        FRACTIONS_SCHEMA,
        [(24691, 2), (-980, 1), (-1, 1000), (-1245, 1000), (425, 100), (None, 1)],
    )
    assert collect_tuples(
        df.select(
            *(
                format_metric(fraction(), style)
                for style in ("dollars", "points", "percent")
            )
        )
    ) == [
        ("$12,346", "+12345.50 pp", "12345.5%"),
        ("$-980", "-980.00 pp", "-980.0%"),
        ("$0", "+0.00 pp", "0.0%"),
        ("$-1", "-1.24 pp", "-1.2%"),
        ("$4", "+4.25 pp", "4.2%"),
        (None, None, None),
    ]


def test_significance_and_direction_at_boundary_values(spark):
    df = create_dataframe(spark, "x double", [(0.05,), (0.0,), (None,)])
    result_df = df.select(is_significant(F.col("x")), direction(F.col("x")))
    assert collect_tuples(result_df) == [
        (False, "higher"),
        (True, "lower"),
        (None, None),
    ]


def integrate_t_tail(t: float, dof: int) -> float:
    """Compute the tail area by Gauss-Legendre quadrature of cos^(dof-1), the density under t = sqrt(dof) tan(x)."""
    nodes, weights = np.polynomial.legendre.leggauss(200)

    def integrate_from(start: float) -> float:
        end = min(math.pi / 2, start + 12 / math.sqrt(dof))
        x = start + (nodes + 1) / 2 * (end - start)
        return (
            (end - start) * weights @ np.exp(-(dof - 1) / 2 * np.log1p(np.tan(x) ** 2))
        )

    return integrate_from(math.atan(abs(t) / math.sqrt(dof))) / integrate_from(0)


def test_p_values_retain_precision_at_any_sample_size(spark):
    cases = [
        (t, dof)
        for t in (0.0, 0.01, -0.99, 1.0, 1.96, 2.99, -3.0, 8.0, 30.0)
        for dof in (1, 2, 3, 8, 9, 13, 100, 5000, 10**6, 10**11)
    ]
    p_values_df = create_dataframe(spark, "t double, df bigint", cases).select(
        two_sided_p(F.col("t"), F.col("df"))
    )
    expected = [integrate_t_tail(*case) for case in cases]
    assert [p for (p,) in collect_tuples(p_values_df)] == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_p_value_edge_cases(spark):
    input_df = create_dataframe(
        spark, "t double, df bigint", [(math.inf, 3), (None, 3), (1.0, 0), (1.0, None)]
    )
    assert collect_tuples(input_df.select(two_sided_p(F.col("t"), F.col("df")))) == [
        (0.0,),
        (None,),
        (None,),
        (None,),
    ]


def test_critical_values_match_published_tables_and_tail_probability(spark):
    published = {
        1: 12.706,
        2: 4.303,
        5: 2.571,
        13: 2.160,
        100: 1.984,
        101: 1.984,
        1000: 1.962,
    }
    critical_df = create_dataframe(
        spark, "df bigint", [(dof,) for dof in published]
    ).withColumn("t", critical_t(F.col("df")))
    critical_values, p_values = zip(
        *collect_tuples(critical_df.select("t", two_sided_p(F.col("t"), F.col("df"))))
    )
    assert critical_values == pytest.approx(list(published.values()), abs=5e-4)
    assert p_values == pytest.approx([0.05] * len(published), abs=1e-10)
