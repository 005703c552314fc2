"""Strict parsing of text and JSON fields.

Spark's casts and its CSV and JSON readers are lenient: they accept ``NaN``, ``1d``, a date without a time, or text
after the closing brace. Malformed payment data must not be coerced, so each field's format is validated before casting.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

_WHITESPACE_PATTERN = r"[ \t\r\n]*"

# The accepted format for each type. Calendar dates are validated by the subsequent cast.
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}

# The JSON format that producers typically use for each type, with the value as the only capture group.
_CANONICAL_JSON_PATTERNS = {
    "bigint": r"(-?(?:0|[1-9][0-9]*))",
    "double": r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?)",
    "timestamp": f'"({_TYPE_PATTERNS["timestamp"].replace(" ", "T")})"',
}

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken'
)"""


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only spaces, tabs and line breaks."""
    return rf"({text} RLIKE r'\A{_WHITESPACE_PATTERN}\z')"


def starts_with_json_object(text: str) -> str:
    """Check whether the first non-whitespace character is an opening brace."""
    return rf"({text} RLIKE r'\A{_WHITESPACE_PATTERN}[{{]')"


def is_well_formed_record(text: str, sql_types: Iterable[str]) -> str:
    """Check whether the text is a comma-separated record with exactly one well-formed field per given type."""
    return rf"({text} RLIKE r'\A{','.join(_TYPE_PATTERNS[sql_type] for sql_type in sql_types)}\z')"


def extract_canonical_json_values(text: str, field_types: Mapping[str, str]) -> str:
    """Extract values for ``parse_text`` from a canonically formatted JSON object with exactly these keys, in order.

    Returns null for any other text, which must fall back to ``parse_json_object``. That is several times slower.
    """
    members_pattern = ", ?".join(
        f'"{key}": ?{_CANONICAL_JSON_PATTERNS[sql_type]}'
        for key, sql_type in field_types.items()
    )
    group_refs = ",".join(f"${index + 1}" for index in range(len(field_types)))
    values = rf"nullif(regexp_replace({text}, r'\A[{{]{members_pattern}[}}]\z', '{group_refs}'), {text})"
    return f"split(replace({values}, 'T', ' '), ',')"


def parse_text(
    text: str, sql_type: str, padded: bool = False, vouched: str = "false"
) -> str:
    """Parse the text as a bigint, finite double or timestamp, returning null if it is malformed.

    Format validation is skipped for rows where the ``vouched`` predicate is true. Validating a whole record once is
    much cheaper than validating each field.
    """
    padding = _WHITESPACE_PATTERN if padded else ""
    value = f"try_cast({text} AS {sql_type})"
    is_valid = rf"({vouched} OR {text} RLIKE r'\A{padding}{_TYPE_PATTERNS[sql_type]}{padding}\z')"
    if sql_type == "double":
        is_valid += f" AND abs({value}) < double('inf')"
    return f"CASE WHEN {is_valid} THEN {value} END"


def json_value_as_text(variant: str, sql_type: str) -> str:
    """Format a JSON value for ``parse_text``: an empty string if null or missing, null if it has the wrong type.

    Numbers must be unquoted, and timestamps must be strings with a ``T`` between the date and time.
    """
    variant_type = f"schema_of_variant({variant})"
    text = f"string({variant})"
    case_branch = {
        "bigint": f"WHEN {variant_type} = 'BIGINT' THEN {text}",
        "double": f"WHEN {variant_type} != 'STRING' THEN {text}",
        "timestamp": f"ELSE {json_time_as_text(text)}",
    }[sql_type]
    return f"CASE WHEN {variant} IS NULL OR is_variant_null({variant}) THEN '' {case_branch} END"


def json_time_as_text(text: str) -> str:
    """Format a ``T``-separated timestamp for ``parse_text``, returning null for any other text."""
    return rf"if({text} RLIKE r'\A[0-9-]+T[0-9:]+\z', replace({text}, 'T', ' '), NULL)"


def parse_json_object(text: str, keys: Iterable[str], value_type: str) -> str:
    """Parse the given top-level keys into a struct, returning null unless the text is exactly one JSON object.

    ``from_json`` stops reading at the end of the first value. To detect trailing content, the text is parsed as the
    first element of a two-element array that must end with a sentinel derived from the text. ``from_json`` also
    continues after an error inside a value, which can only be detected through the corrupt record column.
    """
    struct_fields = ", ".join(f"{key}: {value_type}" for key in keys)
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"""concat('{{"items":[', {text}, ',{{"_end":', {sentinel}, '}}]}}')"""
    parsed = f"from_json({wrapped}, 'items array<struct<{struct_fields}, _end: string>>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"json.broken IS NULL AND size(json.items) = 2 AND get(json.items, 1)._end = {sentinel}"
    return f"transform(array({parsed}), json -> if({is_valid}, get(json.items, 0), NULL))[0]"
