"""Money and percentage arithmetic that rounds once, half away from zero, and is independent of partitioning.

Amounts are summed as integer cents, because Spark sums a ``bigint`` about twice as fast as a wide decimal and
shuffles a quarter of the bytes. A total above 46 quadrillion dollars raises an overflow error.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

AMOUNT_TYPE = "decimal(12,2)"
REPORT_DECIMAL_TYPE = "decimal(22,2)"
CENT = Decimal("0.01")
HALF_CENT = Decimal("0.005")

# Decimal digits per limb in long multiplication, small enough that sums of three-limb products fit in a bigint.
_DIGIT_PLACES = 5

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column."""
    return col(value) if isinstance(value, str) else value


def to_report_decimal(value: ColumnOrName) -> Column:
    """Cast a number to the decimal type used in reports, rounding to two places."""
    return to_column(value).cast(REPORT_DECIMAL_TYPE)


def cents(amount_col: str = "amount_usd") -> Column:
    """Convert an amount column to integer cents."""
    return expr(f"bigint({amount_col} * 100)")


def cents_to_dollars(amount_cents: ColumnOrName) -> Column:
    """Convert integer cents to dollars."""
    return to_report_decimal(to_column(amount_cents) * CENT)


def to_wide_decimal(number: ColumnOrName) -> Column:
    """Cast an integer to a decimal, for products that would overflow a ``bigint``."""
    return to_column(number).cast("decimal(19,0)")


def squared(number: ColumnOrName) -> Column:
    """Return the exact square of an integer."""
    return to_wide_decimal(number) * to_column(number)


def _long_multiply(factors: Sequence[Column]) -> Column:
    """Return the limbs of a product, least significant first and without carry propagation."""

    def to_limbs(number: Column) -> Column:
        digit_groups = regexp_extract_all(
            lpad(number.cast("string"), 40, "0"), lit(f".{{{_DIGIT_PLACES}}}"), 0
        )
        return reverse(digit_groups.cast("array<bigint>"))

    def multiply(product: Column, factor: Column) -> Column:
        def compute_limb(index: Column) -> Column:
            terms = transform(
                factor,
                lambda limb, shift: limb * zero_if_null(get(product, index - shift)),
            )
            return aggregate(terms, expr("0L"), lambda acc, term: acc + term)

        return transform(
            sequence(lit(0), size(product) + size(factor) - 2), compute_limb
        )

    return aggregate(array(*map(to_limbs, factors)), expr("array(1L)"), multiply)


def product_exceeds(
    left_factors: Sequence[Column], right_factors: Sequence[Column]
) -> Column:
    """Test exactly whether one product of three non-negative integers (up to 38 digits each) exceeds another."""

    def propagate_carry(carry: Column, limb: Column) -> Column:
        return integer_divide(
            carry + limb - pmod(carry + limb, lit(10**_DIGIT_PLACES)), 10**_DIGIT_PLACES
        )

    limb_diffs = zip_with(
        _long_multiply(right_factors), _long_multiply(left_factors), lambda x, y: x - y
    )
    return aggregate(limb_diffs, expr("0L"), propagate_carry) < 0


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide and truncate the quotient toward zero."""
    return call_function(
        "div", dividend, lit(divisor) if isinstance(divisor, int) else divisor
    )


def average(total_cents: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a total in cents by a count, returning dollars to two decimal places, or null for a zero count.

    Truncating the quotient to half cents never crosses a rounding boundary, so the result is exact for operands of
    any size, and integer operands need no decimal division.
    """
    count = to_column(count)
    return when(
        count != 0,
        to_report_decimal(
            integer_divide(to_column(total_cents) * 2, count) * HALF_CENT
        ),
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide two integers or decimals, rounding to two decimal places; null for a zero divisor."""
    return average(to_column(dividend) * 100, divisor)


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``whole``, to two decimal places; null if ``whole`` is zero."""
    return average(to_column(part) * 10_000, whole)


def stddev_from_sums(
    count: ColumnOrName, total_cents: ColumnOrName, sum_squares: ColumnOrName
) -> Column:
    """Compute the sample standard deviation in dollars from the count, sum and sum of squares of amounts in cents.

    Returns null for fewer than two amounts. The sum of squares is first centered exactly on the integer part of the
    mean, to avoid catastrophic cancellation after the cast to double.
    """
    count = to_column(count)
    total = to_column(total_cents)
    remainder = total % count
    centered = (
        to_column(sum_squares)
        - to_wide_decimal(integer_divide(total, count)) * (total + remainder)
    ).cast("double")
    variance = (centered - F.pow(remainder, 2) / count) / (count - 1)
    return when(count > 1, cents_to_dollars(floor(sqrt(variance) + 0.5)))


def lowest_outlier(
    mean: ColumnOrName, stddev: ColumnOrName, z_limit: int | Decimal
) -> Column:
    """Return the smallest amount whose z-score, rounded to two places, exceeds ``z_limit``; null unless stddev > 0."""
    stddev = to_column(stddev)
    return when(
        stddev > 0,
        to_report_decimal(ceil(to_column(mean) + stddev * (z_limit + HALF_CENT), 2)),
    )
