"""Strict JSON parsing, and helpers for objects with dynamic keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    from_json,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from freshet.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flagged",
}


def parse_json(
    text: Column,
    schema: str,
    on_type_mismatch: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Parse a string holding exactly one JSON value of the given type; return null otherwise.

    ``from_json`` alone ignores trailing content and accepts a single object as an array. Parsing
    the text as the first element of a two-element array prevents both. It also continues after an
    error in a nested field, so records flagged as corrupt are reparsed as raw strings to validate
    their syntax. Valid syntax means a field had the wrong type, and the value is passed to
    `on_type_mismatch`.
    """

    def parse_wrapped(element_type: str) -> Column:
        wrapped = concat(lit('{"pair":['), text, lit(",null]}"))
        return from_json(
            wrapped, f"pair array<{element_type}>, flagged string", _STRICT_JSON_OPTIONS
        )

    def validate_and_unwrap(parsed: Column) -> Column:
        pair = parsed["pair"]
        value = when(parsed["flagged"].isNull(), pair[0])
        value = value.when(
            parse_wrapped("string")["flagged"].isNull(), on_type_mismatch(pair[0])
        )
        return when((size(pair) == 2) & pair[1].isNull(), value)

    return _evaluate_once(parse_wrapped(schema), validate_and_unwrap)


def extract_numeric_members(text: Column, excluded_keys: Sequence[str] = ()) -> Column:
    """Return an object's top-level members as a ``(key, value)`` array, or null for a non-object.

    The value is null unless it is a finite number whose key is not in `excluded_keys`. Numeric
    strings and booleans are not treated as numbers.
    """

    def to_numeric_member(member: Column) -> Column:
        key, value = member["key"], member["value"]
        should_cast = F.ascii(value).between(ord("-"), ord("9")) & ~_is_marked_key_in(
            key, excluded_keys
        )
        number = when(should_cast, finite_or_null(value.try_cast("double")))
        return struct(_string_value(key).alias("key"), number.alias("value"))

    return transform(_parse_marked_members(text), to_numeric_member)


def extend_object(
    document: Column, text: Column, excluded_keys: Sequence[str] = ()
) -> Column:
    """Add the members of `text`, if it is an object, to the non-empty JSON object `document`."""

    def serialize_member(member: Column) -> Column:
        key, value = member["key"], member["value"]
        encoded = when(_is_string(value), _quote(_string_value(value))).otherwise(
            _unmark(value)
        )
        pair = concat(
            _quote(_string_value(key)), lit(":"), coalesce(encoded, lit("null"))
        )
        return when(~_is_marked_key_in(key, excluded_keys), pair)

    members = transform(_parse_marked_members(text), serialize_member)
    return concat(
        lit("{"), concat_ws(",", _strip_brackets(document), members), lit("}")
    )


def _parse_marked_members(text: Column) -> Column:
    """Parse an object into marked ``(key, value)`` strings, keeping the last value for each key.

    In a string map, ``3`` and ``"3"`` are indistinguishable, and Spark's variant type rejects
    duplicate keys. A marker space is therefore inserted after every quote before parsing.
    Whitespace between JSON tokens is ignored, so only strings end up with a leading space.
    """
    for quote in ('"', r"\u0022"):
        text = replace(text, lit(quote), lit(f"{quote} "))

    def deduplicate_keys(parsed: Column) -> Column:
        keys = map_keys(parsed)
        members = map_entries(parsed)

        def is_last_occurrence(member: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), member["key"])

        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, F.filter(members, is_last_occurrence)).otherwise(
            members
        )

    return _evaluate_once(parse_json(text, "map<string,string>"), deduplicate_keys)


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating an expensive `value` only once even if `fn` reuses it."""
    return transform(array(value), fn)[0]


def _is_string(marked: Column) -> Column:
    return marked.startswith(" ")


def _is_marked_key_in(marked: Column, names: Sequence[str]) -> Column:
    return marked.isin([f" {name}" for name in names])


def _unmark(marked: Column) -> Column:
    return replace(marked, lit('" '), lit('"'))


def _string_value(marked: Column) -> Column:
    return _unmark(substr(marked, lit(2)))


def _quote(value: Column) -> Column:
    return _strip_brackets(to_json(array(value)))


def _strip_brackets(bracketed: Column) -> Column:
    return regexp_extract(bracketed, r"(?s)^.(.*).\z", 1)
