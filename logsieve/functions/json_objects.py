"""Strict parsing and format-preserving editing of JSON object strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    concat,
    from_json,
    get,
    isnull,
    json_object_keys,
    left,
    lit,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from logsieve.functions.basics import constant, let
from logsieve.functions.text import contains_any

SCORE_FIELD = "anomaly_score"

_WHITE_SPACE = " \t\r\n"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INNERMOST_CONTAINER_PATTERN = rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\]}}]'
_UP_TO_COMMA_PATTERN = (
    rf'(?:{_STRING_PATTERN}|[^",\[{{]++|{_INNERMOST_CONTAINER_PATTERN}|[\[{{])++'
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Maps Spark SQL scalar types, and the opening brackets of containers, to JSON types.
_SQL_TO_JSON_TYPES = {
    "STRING": "string",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "[": "array",
    "{": "object",
}

_FRAGMENTS_PER_BLOCK = 256


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` as a struct of ``fields_ddl``, or return null unless it is exactly one conforming JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is wrapped in an
    array between two sentinels, which are one element apart only if the text is exactly one value. The sentinel is a
    hash of the text itself, so malicious input cannot easily forge it.
    """
    sentinel = F.hex(xxhash64(text))
    prefix = lit('{"entries":[{"seal":"')
    suffix = lit('"}]}')
    wrapped = let(
        sentinel,
        lambda digest: concat(
            prefix, digest, lit('"},'), text, lit(',{"seal":"'), digest, suffix
        ),
    )

    def unwrap(envelope: Column) -> Column:
        header, entry, trailer = (get(envelope["entries"], index) for index in range(3))
        is_valid = (
            isnull(envelope["damage"])
            & (header["seal"] == sentinel)
            & (trailer["seal"] == header["seal"])
        )
        return when(is_valid, entry)

    return let(
        from_json(
            wrapped,
            f"entries array<struct<{fields_ddl}, seal string>>, damage string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def _sql_type(value: Column) -> Column:
    """Return the SQL type of a scalar variant, or the opening bracket of an array or object.

    Spark's schema inference fails on an object if any key within it contains an unpaired surrogate.
    """

    def infer_type(first_char: Column) -> Column:
        return when(first_char.isin("[", "{"), first_char).otherwise(
            substring_index(schema_of_variant(value), "(", 1)
        )

    return let(left(to_json(value), lit(1)), infer_type)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: ``string``, ``number``, ``boolean``, ``null``, ``array`` or ``object``."""
    return constant(_SQL_TO_JSON_TYPES, "map<string, string>")[_sql_type(value)]


def json_integer(value: Column) -> Column:
    """Cast a variant to bigint, or return null unless it is an integer literal that fits in 64 bits."""
    return when(_sql_type(value) == "BIGINT", value.try_cast("bigint"))


def json_number(value: Column) -> Column:
    """Cast a variant to double, or return null unless it is a JSON number."""
    return when(json_type(value) == "number", value.try_cast("double"))


def json_members(value: Column) -> Column:
    """Cast a variant object to a map of keys to variants, or return null if it is not an object."""
    return value.try_cast("map<string, variant>")


def field_names(json_object: Column) -> Column:
    """Return the distinct top-level keys of an object, sorted by code point."""
    return sort_array(array_distinct(json_object_keys(json_object)))


def may_have_key(text: Column, keys: Sequence[str]) -> Column:
    """Prefilter JSON text with no false negatives: true if it contains one of ``keys`` or an escape sequence."""
    return contains_any(text, [*keys, "\\"])


def drop_json_fields(json_object: Column, keys: Sequence[str]) -> Column:
    """Remove the top-level ``keys`` from a valid JSON object, preserving the remaining text verbatim."""
    keys_to_drop = constant(keys, "array<string>")
    has_any_key = may_have_key(json_object, keys) & arrays_overlap(
        json_object_keys(json_object), keys_to_drop
    )
    return when(has_any_key, _remove_fields_from_text(json_object, keys)).otherwise(
        json_object
    )


def with_score(json_object: Column, score: Column) -> Column:
    """Add or replace the top-level ``anomaly_score`` of a valid JSON object and return it on a single line."""
    members = _strip_outer_braces(drop_json_fields(json_object, [SCORE_FIELD]))
    # In valid JSON an unescaped line break can only be whitespace, so it is safe to replace.
    members = replace(replace(members, lit("\n"), lit(" ")), lit("\r"), lit(" "))
    prefix = concat(lit("{"), ltrim(concat(members, lit(", ")), lit(", ")))
    return concat(prefix, lit(f'"{SCORE_FIELD}": '), score.cast("string"), lit("}"))


def _strip_outer_braces(json_object: Column) -> Column:
    """Return the text between an object's outer braces, with surrounding whitespace trimmed."""
    left_trimmed = ltrim(json_object, lit(_WHITE_SPACE + "{"))
    return regexp_extract(left_trimmed, r"(?s)\A(.*\S)?\s*\}\s*\z", 1)


def _remove_fields_from_text(json_object: Column, keys: Sequence[str]) -> Column:
    """Remove fields from the raw text, since parsing and reserializing would alter numbers and escapes.

    The text is split on commas outside strings and innermost containers. A fragment at depth 0 starts a top-level
    field, and subsequent fragments are kept or dropped with it until the next field starts. ``aggregate`` copies its
    accumulator array at every step, so fragments are processed in small blocks that are joined once at the end.
    """

    def make_state(depth: Column, keep: Column, retained: Column) -> Column:
        return struct(depth.alias("depth"), keep.alias("keep"), retained.alias("kept"))

    def merge_fragment(acc: Column, fragment: Column) -> Column:
        parsed_keys = json_object_keys(
            concat(lit("{"), regexp_extract(fragment, _STRING_PATTERN, 0), lit(":0}"))
        )
        without_strings = regexp_replace(fragment, _STRING_PATTERN, "")
        depth_delta = regexp_count(without_strings, lit(r"[\[{]")) - regexp_count(
            without_strings, lit(r"[\]}]")
        )
        depth = acc["depth"] + when(
            contains_any(fragment, "[]{}"), depth_delta
        ).otherwise(0)
        matches_key = may_have_key(fragment, keys) & get(parsed_keys, 0).isin(*keys)
        should_keep = when(acc["depth"] == 0, ~matches_key).otherwise(acc["keep"])
        return let(
            should_keep,
            lambda keep: make_state(
                depth, keep, concat(acc["kept"], array(when(keep, fragment)))
            ),
        )

    def filter_and_join(fragments: Column) -> Column:
        def merge_block(acc: Column, offset: Column) -> Column:
            def finish_block(block_acc: Column) -> Column:
                text = nullif(array_join(block_acc["kept"], ","), lit(""))
                return make_state(
                    block_acc["depth"],
                    block_acc["keep"],
                    concat(acc["kept"], array(text)),
                )

            block = F.slice(fragments, offset + 1, _FRAGMENTS_PER_BLOCK)
            return aggregate(
                block,
                make_state(acc["depth"], acc["keep"], empty_array),
                merge_fragment,
                finish_block,
            )

        offsets = sequence(lit(0), size(fragments), lit(_FRAGMENTS_PER_BLOCK))
        return array_join(
            aggregate(offsets, make_state(lit(0), lit(True), empty_array), merge_block)[
                "kept"
            ],
            ",",
        )

    empty_array = array().cast("array<string>")
    all_fragments = regexp_extract_all(
        _strip_outer_braces(json_object), lit(_UP_TO_COMMA_PATTERN), 0
    )
    return concat(lit("{"), let(all_fragments, filter_and_join), lit("}"))
