"""Column expressions over the raw payload of a log line."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

# Matches a single- or double-quoted string literal as accepted by the JSON reader, or an unterminated one. Possessive
# quantifiers keep matching linear in time and constant in stack usage, regardless of line length.
_DOUBLE_QUOTED_REST = r'(?s:[^"\\]++|\\.)*+"?+'
_SINGLE_QUOTED_REST = r"(?s:[^'\\]++|\\.)*+'?+"
_STRING = f"\"{_DOUBLE_QUOTED_REST}|'{_SINGLE_QUOTED_REST}"

# The expression that is hashed to produce the record key.
_RECORD_HASH_INPUT = "concat_ws('||', source_file, raw_payload)"
# True if another file name and payload could produce the same hash input, with the separator at a different position.
KEY_MAY_COLLIDE = (
    "(contains(source_file, '|') OR contains(raw_payload, '|')) IS NOT FALSE"
)
# True for at least one of any two distinct records with the same hash input: the one with the longer file name or a
# null field.
KEY_IS_AMBIGUOUS = "(contains(source_file, '|') OR raw_payload IS NULL) IS NOT FALSE"


def record_id() -> Column:
    """Return the record key. Identical lines in the same file are one record, even across repeated reads."""
    return expr(f"sha2({_RECORD_HASH_INPUT}, 256)")


def compact_record_key() -> Column:
    """Return 128 bits of the SHA-256 of `record_id` as a binary key for shuffles, where hex strings don't compress."""
    return expr("unhex(substring(sha2(string(record_id), 256), 1, 32)) AS record_id")


def source_file_prefix() -> Column:
    """Return the file name up to the first '|'. All rows with the same `record_id` share this prefix."""
    return substring_index("source_file", "|", 1)


def normalize_json_structure(payload: Column) -> Column:
    """Replace plain string values with empty strings, and digits outside strings with 1.

    This preserves JSON validity or invalidity, keys and value types. Most lines share their normalised form.
    """
    plain_value_pattern = r'"[^"\\\x00-\x1f]*+"(?!\s*+:)'
    masked_payload = regexp_replace(
        payload,
        rf"""\G((?:[^"']++|(?!{plain_value_pattern})(?:{_STRING}))*+){plain_value_pattern}""",
        '$1""',
    )
    return regexp_replace(
        masked_payload,
        rf"""\G((?:[^"'1-9]++|{_STRING})*+)[0-9]{{1,18}}+(?![0-9])""",
        r"$1\1",
    )


def prefix_json_strings(payload: Column) -> Column:
    """Prefix every key and string value with 's', so that "45" and 45 stay distinct when parsed as strings."""
    return regexp_replace(
        payload, f"(\")({_DOUBLE_QUOTED_REST})|(')({_SINGLE_QUOTED_REST})", "$1$3s$2$4"
    )


def extract_key_types(payload: Column) -> Column:
    """Return the top-level JSON keys as sorted (key_name, position, value_type) structs, including duplicates.

    Return null if the payload does not parse as a JSON object.
    """
    entries = map_entries(
        from_json(prefix_json_strings(payload), "map<string, string>")
    )
    return sort_array(transform(entries, _build_key_type_struct))


def _build_key_type_struct(entry: Column, position: Column) -> Column:
    key_name = substr(entry["key"], lit(2))
    value = entry["value"]
    value_type = (
        when(value.isNull(), "null")
        .when(value.startswith("s"), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("^-?[0-9]+$"), "integer")
        .otherwise("decimal")
    )
    return struct(
        key_name.alias("key_name"),
        position.alias("position"),
        value_type.alias("value_type"),
    )


def strip_zero_fractions(payload: Column) -> Column:
    """Rewrite numbers such as 45.0 or 45.00 as 45. String literals are left unchanged."""
    return regexp_replace(payload, rf"({_STRING})|(?<=[0-9])\.0++(?![0-9eE])", "$1")
