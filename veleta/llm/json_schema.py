"""Validate VARIANT values against a JSON Schema using column expressions."""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes that identify each JSON type from its serialized text.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": "^[-0-9]",
    "integer": r"^-?[0-9]+(\.0+)?$",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_ASSERTION_KEYWORDS = {
    *(
        "type",
        "enum",
        "pattern",
        "properties",
        "required",
        "additionalProperties",
        "items",
    ),
    *("minimum", "maximum", "minLength", "maxLength", "minItems", "maxItems"),
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return an array with one ``path: keyword`` string per ``schema`` violation in ``value``.

    A SQL null is treated as a missing value and has no violations. Unsupported keywords raise
    ``ValueError`` immediately, so a schema is never only partially enforced.
    """
    if unsupported := set(schema) - _ASSERTION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords at {path}: {sorted(unsupported)}"
        )
    if not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(f"additionalProperties at {path} must be true or false")
    fields = F.try_variant_get(value, "$", "map<string, variant>")
    items = F.try_variant_get(value, "$", "array<variant>")

    def get_field(name: str) -> Column:
        return F.try_element_at(fields, F.lit(name))

    checks = _iter_keyword_checks(value, fields, items, schema)
    direct_violations = [
        F.when(is_violated, f"{path}: {keyword}") for keyword, is_violated in checks
    ]
    direct_violations += [
        F.when(~F.map_contains_key(fields, name), f"{path}.{name}: required")
        for name in schema.get("required", [])
    ]
    violations = [F.array(*direct_violations).cast("array<string>")]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(find_violations(get_field(name), subschema, f"{path}.{name}"))
    if "items" in schema:
        item_violations = F.transform(
            items, lambda item: find_violations(item, schema["items"], f"{path}[]")
        )
        violations.append(F.coalesce(F.flatten(item_violations), F.array()))
    return F.array_distinct(F.filter(F.concat(*violations), lambda x: x.isNotNull()))


def _iter_keyword_checks(
    value: Column, fields: Column, items: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    """Yield ``(keyword, violation condition)`` for each keyword that applies to the value itself."""
    json_text = F.to_json(value)

    def as_type(json_type: str, sql_type: str) -> Column:
        has_type = json_text.rlike(_TYPE_PATTERNS[json_type])
        return F.when(has_type, F.try_variant_get(value, "$", sql_type))

    number = as_type("number", "double")
    string = as_type("string", "string")
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield "type", ~json_text.rlike(
            "|".join(_TYPE_PATTERNS[name] for name in allowed_types)
        )
    if "enum" in schema:
        members = [F.parse_json(F.lit(json.dumps(member))) for member in schema["enum"]]
        yield "enum", ~json_text.isin([F.to_json(member) for member in members])
    if "pattern" in schema:
        yield "pattern", ~string.rlike(schema["pattern"])
    if schema.get("additionalProperties") is False:
        allowed_keys = list(schema.get("properties", {}))
        yield "additionalProperties", F.exists(
            F.map_keys(fields), lambda name: ~name.isin(allowed_keys)
        )
    for min_keyword, max_keyword, actual in [
        ("minimum", "maximum", number),
        ("minLength", "maxLength", F.length(string)),
        ("minItems", "maxItems", F.array_size(items)),
    ]:
        if min_keyword in schema:
            yield min_keyword, actual < schema[min_keyword]
        if max_keyword in schema:
            yield max_keyword, actual > schema[max_keyword]
