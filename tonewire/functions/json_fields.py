"""Strict JSON parsing without type coercion. Malformed input returns null and never raises.

Input that matches the schema is parsed directly. However, Spark coerces any value in a string
field, so ``5`` is indistinguishable from ``"5"`` and ``0.0001`` becomes ``1.0E-4``. It also reports
other type mismatches as corrupt records. Such input falls back to parsing with type tags: the
string ``"x"`` becomes ``"|x"`` and the number ``5`` becomes ``"5|"``. Tagging does not change
whether the JSON is valid, and every value is then parsed as a string that shows its original type.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tonewire.functions.binding import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Match a number only where a value can end, so tagging cannot turn it into an object key.
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?(?=\s*+[,\]}])"
)


class JsonFieldType(NamedTuple):
    """A field's Spark data type and the function that decodes its tagged value."""

    data_type: str
    from_tagged: Callable[[Column], Column]


def _untag_string(value: Column) -> Column:
    return F.when(value.startswith("|"), F.substr(value, F.lit(2)))


def _untag_integer(value: Column) -> Column:
    digits = F.substring_index(value, "|", 1)
    return F.when(value.rlike(r"^-?[0-9]++\|"), digits.try_cast("bigint"))


def _untag_as_text(value: Column) -> Column:
    number_pattern = rf'\G((?:[^"]++|"\|{_STRING_CONTENT_PATTERN}")*+)"([^"|]++)\|"'
    string_pattern = rf'"\|({_STRING_CONTENT_PATTERN})"'
    nested = F.regexp_replace(
        F.regexp_replace(value, number_pattern, "$1$2"), string_pattern, '"$1"'
    )
    number = F.when(value.endswith("|"), F.substring_index(value, "|", 1))
    return F.coalesce(_untag_string(value), number, nested)


# Null unless the value is a JSON string or an unquoted 64-bit integer, respectively.
STRING = JsonFieldType("string", _untag_string)
INTEGER = JsonFieldType("bigint", _untag_integer)
# A string's content, or compact JSON for any other value, preserving number formatting.
ANY_AS_TEXT = JsonFieldType("string", _untag_as_text)


def decode_json_bytes(data: Column) -> Column:
    """Decode bytes to JSON text, turning malformed UTF-8 into a JSON syntax error.

    Malformed sequences become NUL, which is never valid in JSON. Existing replacement characters
    are escaped first so they are not mistaken for malformed sequences.
    """
    text = data.cast("string")
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")
    repaired = F.make_valid_utf8(F.replace(text, replacement, F.lit(r"\ufffd")))
    return F.coalesce(
        F.try_validate_utf8(text), F.replace(repaired, replacement, F.lit("\0"))
    )


def parse_leading_object(text: Column, fields: Mapping[str, JsonFieldType]) -> Column:
    """Parse ``fields`` from the leading JSON object; return null if it is missing or incomplete."""

    def parse_object(text: Column) -> Column:
        # Skip the fast path for truncated input: it would fail both parsers, and failures are slow.
        use_fast_path = text.endswith("}") & ~_may_be_coerced(text, fields)
        fast_path_result = F.when(
            use_fast_path, _parse_strict(text, _to_ddl_schema(fields))
        )
        return F.coalesce(
            fast_path_result, _parse_tagged_object(_tag_tokens(text), fields)
        )

    return let(text, parse_object)


def parse_object_array(text: Column, fields: Mapping[str, JsonFieldType]) -> Column:
    """Parse ``fields`` from each array element; return null unless ``text`` is one JSON array.

    Non-object elements become null. Spark ignores trailing content after a JSON value, so the
    input is wrapped in an outer array that must contain only the input and its checksum.
    """

    def parse_elements(text: Column, element_type: str) -> Column:
        checksum = F.xxhash64(text).cast("string")
        suffix = F.lit(f',[{{"{next(iter(fields))}":'), checksum, F.lit("}]]}")
        wrapped = F.concat(F.lit('{"outer":['), text, *suffix)
        return let(
            _parse_strict(wrapped, f"outer array<array<{element_type}>>")["outer"],
            lambda outer: F.when(
                F.get(outer, 1).cast("string").contains(checksum), outer[0]
            ),
        )

    # Untagged input could close the wrapper array and inject a duplicate "outer" key.
    needs_tags = _may_be_coerced(text, fields) | text.contains('"outer"')
    fast_path_result = F.when(
        ~needs_tags, parse_elements(text, f"struct<{_to_ddl_schema(fields)}>")
    )
    tagged_elements = let(
        _tag_tokens(text), lambda tagged: parse_elements(tagged, "string")
    )
    return F.coalesce(
        fast_path_result,
        F.transform(
            tagged_elements, lambda element: _parse_tagged_object(element, fields)
        ),
    )


def _may_be_coerced(text: Column, fields: Mapping[str, JsonFieldType]) -> Column:
    """Check whether a string field may hold a non-string, even under a Unicode-escaped key."""
    string_fields = (
        name for name, field_type in fields.items() if field_type.data_type == "string"
    )
    patterns = [rf'"{name}"\s*+:\s*+[^"]' for name in string_fields] + [r"\\u00[4-7]"]
    return reduce(or_, map(text.rlike, patterns))


def _tag_tokens(text: Column) -> Column:
    token_pattern = (
        rf'\G([^"0-9-]*+)(?:"({_STRING_CONTENT_PATTERN})"|({_NUMBER_PATTERN}))'
    )
    return F.regexp_replace(text, token_pattern, '$1"$3|$2"')


def _parse_tagged_object(tagged: Column, fields: Mapping[str, JsonFieldType]) -> Column:
    def untag_fields(record: Column) -> Column:
        values = (
            field_type.from_tagged(record[f"|{name}"]).alias(name)
            for name, field_type in fields.items()
        )
        return F.when(record.isNotNull(), F.struct(*values))

    return let(
        _parse_strict(tagged, ", ".join(f"`|{name}` string" for name in fields)),
        untag_fields,
    )


def _to_ddl_schema(fields: Mapping[str, JsonFieldType]) -> str:
    return ", ".join(
        f"`{name}` {field_type.data_type}" for name, field_type in fields.items()
    )


def _parse_strict(text: Column, schema: str) -> Column:
    """Parse a JSON object, returning null instead of Spark's partial result if it is corrupt."""
    record = F.from_json(text, f"{schema}, broken string", _STRICT_JSON_OPTIONS)
    return let(
        record,
        lambda parsed: F.when(parsed["broken"].isNull(), parsed.dropFields("broken")),
    )
