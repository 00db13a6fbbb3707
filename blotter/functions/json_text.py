"""Strict JSON parsing. Anything other than one complete value of the expected shape parses to null."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    size,
    struct,
    transform,
    transform_values,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from blotter.schemas import build_schema

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Identifies the sentinel items that surround the payload in the envelope.
SENTINEL_FIELD = "_seal"

# Matches numbers that Spark reformats: decimals, exponents and -0. May give false positives inside strings.
DECIMAL_CANDIDATE_PATTERN = r"[:\[,](?<![0-9]:)\s*+(?:-0|-?[0-9]++[.eE])"

# Matches an unquoted digit in JSON without escapes. Skipping whole strings is several times faster than searching.
UNQUOTED_DIGIT_PATTERN = r'\A(?>[^"0-9]*"[^"]*")*+[^"0-9]*+[0-9]'

# Starting at the end of the previous match, captures the text before the next unquoted number, then the number.
NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)

ColumnTransform = Callable[[Column], Column]


def parse_record(text: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields of a JSON object into a struct of strings.

    Missing and null fields become null, and extra fields are ignored. Non-string values are returned
    as compact JSON with their original number formatting preserved.
    """
    return _parse_strict(
        text,
        _build_string_schema(fields),
        lambda record, restore_numbers: _select_fields(record, fields, restore_numbers),
    )


def parse_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array of objects into an array of structs (see `parse_record`)."""

    def postprocess(records: Column, restore_numbers: ColumnTransform) -> Column:
        are_objects = forall(records, lambda record: record.isNotNull())
        return when(
            are_objects,
            transform(
                records, lambda record: _select_fields(record, fields, restore_numbers)
            ),
        )

    return _parse_strict(text, ArrayType(_build_string_schema(fields)), postprocess)


def parse_text_map(text: Column) -> Column:
    """Parse a JSON object into a map of strings, keeping the last value for duplicate keys."""

    def postprocess(entries: Column, restore_numbers: ColumnTransform) -> Column:
        return transform_values(
            _last_value_per_key(entries), lambda _, value: restore_numbers(value)
        )

    return _parse_strict(text, MapType(StringType(), StringType()), postprocess)


def _build_string_schema(fields: Sequence[str]) -> StructType:
    return build_schema(**dict.fromkeys([*fields, SENTINEL_FIELD], StringType()))


def _select_fields(
    record: Column, fields: Sequence[str], restore_numbers: ColumnTransform
) -> Column:
    return struct(*(restore_numbers(record[name]).alias(name) for name in fields))


def _evaluate_once(value: Column, func: ColumnTransform) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _parse_strict(
    text: Column,
    data_type: DataType,
    postprocess: Callable[[Column, ColumnTransform], Column],
) -> Column:
    """Parse `text` between two sentinels in a JSON envelope and return `postprocess(value, restore_numbers)`.

    On its own, `from_json` ignores trailing content, accepts a single object as an array and returns
    partial results for malformed input. The envelope turns each of these cases into an error.
    The sentinels contain the input's hash, so input that closes the envelope early cannot forge them.

    If the input may contain decimals, numbers are parsed as strings tagged with that hash.
    `restore_numbers` removes the tags.
    """
    is_array = isinstance(data_type, ArrayType)

    def parse(metadata: Column) -> Column:
        sentinel = metadata["seal"]
        has_decimals = metadata["has_decimals"]
        tagged_number_pattern = concat(lit('"?'), sentinel, lit('([-+.0-9eE]+)"?'))
        tagged_text = regexp_replace(
            text, lit(NEXT_NUMBER_PATTERN), concat(lit('$1"'), sentinel, lit('$2"'))
        )
        sentinel_item = concat(
            lit("[" * is_array + f'{{"{SENTINEL_FIELD}":"'),
            sentinel,
            lit('"}' + "]" * is_array),
        )
        items = concat(
            sentinel_item,
            lit(","),
            when(has_decimals, tagged_text).otherwise(text),
            lit(","),
            sentinel_item,
        )

        def restore_numbers(value: Column) -> Column:
            return when(
                has_decimals, regexp_replace(value, tagged_number_pattern, "$1")
            ).otherwise(value)

        def unwrap(parsed: Column) -> Column:
            parsed_items = parsed["items"]
            first, last = (
                (get(parsed_items[i], 0) if is_array else parsed_items[i])[
                    SENTINEL_FIELD
                ]
                for i in (0, 2)
            )
            is_valid = (
                parsed["error"].isNull()
                & (size(parsed_items) == 3)
                & (first == sentinel)
                & (last == sentinel)
            )
            return when(
                is_valid & parsed_items[1].isNotNull(),
                postprocess(parsed_items[1], restore_numbers),
            )

        envelope = concat(lit('{"items":['), items, lit("]}"))
        schema = build_schema(items=ArrayType(data_type), error=StringType())
        return _evaluate_once(from_json(envelope, schema, STRICT_JSON_OPTIONS), unwrap)

    sentinel = concat(lit("#"), F.hex(xxhash64(text)), lit("#"))
    return _evaluate_once(
        struct(
            sentinel.alias("seal"), _may_contain_decimals(text).alias("has_decimals")
        ),
        parse,
    )


def _may_contain_decimals(text: Column) -> Column:
    return (text.contains("\\") | text.rlike(UNQUOTED_DIGIT_PATTERN)) & text.rlike(
        DECIMAL_CANDIDATE_PATTERN
    )


def _last_value_per_key(entries: Column) -> Column:
    keys = map_keys(entries)
    last_entries = F.filter(
        map_entries(entries),
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    return when(has_duplicate_keys, map_from_entries(last_entries)).otherwise(entries)
