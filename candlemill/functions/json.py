"""Strict and lenient JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# No non-string JSON value starts with this character.
_STRING_MARKER = "="


def parse_strict(text: Column, fields: str) -> Column:
    """Parse a JSON object strictly; pass the result to :func:`is_strict` and :func:`members`.

    Spark's parsers stop after the first value and ignore trailing content. The text is therefore
    parsed as the first element of an array that must end in a sentinel, the hash of the text.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":'), _seal(text), F.lit("}]"))
    schema = f"array<struct<{fields}, _seal string>>"
    return F.when(starts_with_object(text), F.from_json(wrapped, schema, _STRICT))


def is_strict(text: Column, parsed: Column) -> Column:
    """Return true if the text is exactly one JSON value of any type; never null."""
    wrapped = F.concat(F.lit("["), text, F.lit(","), _seal(text), F.lit("]"))
    sentinel = F.when(starts_with_object(text), F.get(parsed, 1)["_seal"]).otherwise(
        F.get(F.from_json(wrapped, "array<string>", _STRICT), 1)
    )
    return sentinel.eqNullSafe(_seal(text))


def members(parsed: Column) -> Column:
    """Return the top-level fields from :func:`parse_strict`; null if the text is not an object."""
    return F.get(parsed, 0)


def _seal(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def starts_with_object(text: Column) -> Column:
    """Return true if the text starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(r"^[ \t\r\n]*+\{")


def object_array(text: Column, key: str | None, fields: str) -> Column:
    """Parse the array of objects under a top-level key, or at the root if ``key`` is None.

    A non-object element keeps its position and has no fields. Any such element fails the
    direct parse, and only then does this fall back to parsing each element separately.
    """

    def parse_array(element_type: str) -> Column:
        if key is None:
            return F.when(
                ~starts_with_object(text), F.from_json(text, f"array<{element_type}>")
            )
        return F.from_json(text, f"`{key}` array<{element_type}>")[key]

    fallback = F.transform(
        parse_array("string"), lambda element: _parse_object(element, fields)
    )
    return F.coalesce(parse_array(f"struct<{fields}>"), fallback)


def object_entries(text: Column, fields: str) -> Column:
    """Parse an object of objects into a (key, value) array, preserving order and duplicate keys."""
    fallback = F.transform_values(
        F.from_json(text, "map<string, string>"),
        lambda _, value: _parse_object(value, fields),
    )
    parsed = F.from_json(text, f"map<string, struct<{fields}>>")
    return F.map_entries(F.coalesce(parsed, fallback))


def _parse_object(text: Column, fields: str) -> Column:
    return F.when(starts_with_object(text), F.from_json(text, fields))


def mark_strings(text: Column, key_suffix_pattern: str) -> Column:
    """Prepend a marker to the string values of keys whose suffix matches a pattern.

    Parsed into a string field, the string ``"{}"`` and the object ``{}`` are identical. A variant
    distinguishes them, but can't hold an object with duplicate keys. The marker preserves the
    distinction for :func:`string_value`, :func:`is_truthy` and :func:`strip_marker`.
    """
    return F.regexp_replace(
        text, rf'(?:{key_suffix_pattern})"\s*+:\s*+"', f"$0{_STRING_MARKER}"
    )


def string_value(marked: Column) -> Column:
    """Return a field's content if it is a JSON string, else null."""
    return F.when(marked.startswith(_STRING_MARKER), F.substr(marked, F.lit(2)))


def strip_marker(marked: Column) -> Column:
    """Return a string without its marker, or the JSON text of any other value."""
    return F.coalesce(string_value(marked), marked)


def is_truthy(marked: Column) -> Column:
    """Return true unless a field is absent, null, false, 0 or an empty string, array or object."""
    falsy_pattern = (
        rf"\A(?:{_STRING_MARKER}?|false|-?0(?:\.0+)?(?:[eE].*)?|\[\s*\]|\{{\s*\}})\z"
    )
    return F.coalesce(~marked.rlike(falsy_pattern), F.lit(False))
