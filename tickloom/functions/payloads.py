"""Strict parsing of JSON payloads with built-in functions.

``from_json`` is lenient: it ignores text after the first value, tolerates some syntax errors,
coerces numbers to strings, and returns null for both a missing key and an explicit null. These
helpers work around those limitations.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "damage",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
# Spellings of infinity that the parser accepts but no producer's JSON library emits.
_NONSTANDARD_INFINITY = r"INF|\+Infinity"
_STRING_PREFIX = "'"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _parse_single_object(payload: Column, text: Column, object_type: str) -> Column:
    """Parse ``text`` as ``object_type``, returning null unless the payload is exactly one UTF-8 JSON object.

    The text is wrapped in a two-element array whose second element, a sentinel (the ``seal`` field),
    is reached only if nothing follows the object. The sentinel is a hash of the payload, so a payload
    cannot forge it.
    """
    sentinel = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit('{"pair":['), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]}')
    )
    may_contain_inf = text.contains("INF") | text.contains("+Inf")
    has_nonstandard_inf = may_contain_inf & F.regexp_replace(
        text, _STRING_LITERAL, ""
    ).rlike(_NONSTANDARD_INFINITY)

    def unwrap(parsed: Column) -> Column:
        pair = parsed["pair"]
        has_sentinel = (F.size(pair) == 2) & (
            F.get(pair, 1)["seal"].try_cast("string") == sentinel
        )
        return F.when(parsed["damage"].isNull() & has_sentinel, F.get(pair, 0))

    parsed = F.from_json(
        wrapped_json, f"pair array<{object_type}>, damage string", _JSON_OPTIONS
    )
    return F.when(
        F.is_valid_utf8(payload.cast("string")) & ~has_nonstandard_inf,
        let(parsed, unwrap),
    )


def parse_fields(payload: Column, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct of variants, preserving their JSON types.

    Returns null if the payload is not a JSON object. A missing key is SQL null, an explicit null is
    a variant null, and a duplicate key takes its last value.
    """
    fields_ddl = ", ".join(f"`{key}`: variant" for key in (*keys, "seal"))
    return _parse_single_object(
        payload, payload.cast("string"), f"struct<{fields_ddl}>"
    )


def parse_members(payload: Column) -> Column:
    """Parse all top-level members into a map for ``member_types``, or null if the payload is not a JSON object.

    Every string literal is prefixed first, so that ``"1"`` can be distinguished from ``1``.
    """
    prefixed_json = F.regexp_replace(
        payload.cast("string"), _STRING_LITERAL, f'"{_STRING_PREFIX}$1"'
    )
    return _parse_single_object(payload, prefixed_json, "map<string, string>")


def member_types(members: Column) -> Column:
    """Return an array of ``(field_name, json_type)`` for a map of members. Duplicate keys use the last value."""
    keys = F.map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return F.array_position(F.reverse(keys), entry["key"]) == F.size(keys) - index

    def infer_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith(_STRING_PREFIX), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        field_name = F.substr(entry["key"], F.lit(len(_STRING_PREFIX) + 1))
        return F.struct(field_name.alias("field_name"), json_type.alias("json_type"))

    entries = F.map_entries(members)
    has_unique_keys = F.size(F.array_distinct(keys)) == F.size(keys)
    return F.transform(
        F.when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        ),
        infer_field_type,
    )
