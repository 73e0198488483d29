"""Strict JSON parsing that distinguishes a missing key from an explicit null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_text(text: Column) -> Column:
    """Parse ``text`` for use with :func:`is_valid_json`, :func:`has_path` or :func:`get_string_at`.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. To detect this,
    the text is wrapped in a JSON array with its own hash as a sentinel. The hash is parsed as the
    second element only if the text is a single, complete value.

    The result is a single-row generator, which blocks predicate pushdown. Each string is therefore
    parsed once rather than once per field referenced in a downstream filter.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
    )
    return F.explode(F.array(F.try_parse_json(wrapped)))


def is_valid_json(parsed: Column, text: Column) -> Column:
    """Check whether ``text``, the source of ``parsed``, is exactly one JSON value."""
    return F.try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(F.xxhash64(text))


def has_path(parsed: Column, path: str) -> Column:
    """Check whether a path like ``a[0].b`` exists, even if its value is an explicit null."""
    return F.try_variant_get(parsed, f"$[0].{path}", "variant").isNotNull()


def get_string_at(parsed: Column, path: str) -> Column:
    """Return the value at ``path`` as a string, or null if it is missing or null."""
    return F.try_variant_get(parsed, f"$[0].{path}", "string")


def get_integer_at(parsed: Column, path: str) -> Column:
    """Return the value at ``path`` as an integer, or null if it is missing or cannot be cast."""
    return F.try_variant_get(parsed, f"$[0].{path}", "bigint")
