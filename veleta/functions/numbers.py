"""Parsing, rounding and formatting of numeric measures."""

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Used to reject strings that a cast would accept, such as "12d", "0x1p3", "NaN" or ones with tabs.
_NON_NUMERIC_PATTERN = "[^0-9.eE+ -]"


def to_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, or null. Allows outer spaces, a sign and an exponent."""
    return F.when(
        ~text.rlike(_NON_NUMERIC_PATTERN), finite_or_null(text.try_cast("double"))
    )


def to_numbers(text_columns: Mapping[str, Column]) -> dict[str, Column]:
    """Parse several columns like :func:`to_number`, with a single regex check for most rows.

    Add the results in one projection; otherwise Spark cannot eliminate the common subexpressions.
    """
    all_numeric = ~F.concat_ws("", *text_columns.values()).rlike(_NON_NUMERIC_PATTERN)
    pos_inf = F.lit(math.inf)
    neg_inf = F.lit(-math.inf)

    def parse_number(text: Column) -> Column:
        value = F.when(all_numeric | ~text.rlike(_NON_NUMERIC_PATTERN), text).try_cast(
            "double"
        )
        return F.nullif(F.nullif(value, pos_inf), neg_inf)

    return {name: parse_number(text) for name, text in text_columns.items()}


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def format_decimals(value: Column, digits: int) -> Column:
    """Format ``value`` with exactly ``digits`` decimals, rounding its binary value half to even."""
    pattern = "0." + "0" * digits if digits else "0"
    return F.call_function("format_number", value, F.lit(pattern))


def round_measure(value: Column, digits: int = 2, exact: bool = False) -> Column:
    """Round half to even.

    By default the value is scaled first, so 13.995 becomes 1399.5 and then 14.0. With ``exact``,
    the double's binary value is rounded: 13.995 is stored just below the tie and gives 13.99.
    """
    if exact:
        return format_decimals(value, digits).try_cast("double")
    return F.rint(value * 10**digits) / 10**digits


def number_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to Spark in one call regardless of length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
