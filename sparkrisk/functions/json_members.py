"""Fallback parser that extracts selected members from valid JSON objects that Spark's parser rejects.

Spark's parser limits nesting depth and number length, and doesn't support duplicate keys. None of these should matter
in a value that is never used. This module validates each token against the grammar without converting any values.
It is much slower, so use it only for the rare records that Spark's parser has rejected.
"""

from __future__ import annotations

from collections.abc import Collection

from sparkrisk.functions.fields import json_time_as_text

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_TOKEN_PATTERN = (
    rf"(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false|null|[\[\]{{}}:,])"
)

# Parse table: maps each expected symbol and allowed token to the symbols expected next. A token is identified by its
# first character, or by 0 if it is a number, true, false or null.
_VALUE_PRODUCTIONS = {'"': "", "0": "", "{": "O", "[": "A"}
_GRAMMAR = {
    "V": _VALUE_PRODUCTIONS,
    "O": {"}": "", '"': ":VM"},  # object body
    "M": {"}": "", ",": "K"},  # remaining object members
    "K": {'"': ":VM"},  # object key
    ":": {":": ""},
    "A": {
        "]": "",
        **{token: f"{symbols}I" for token, symbols in _VALUE_PRODUCTIONS.items()},
    },  # array body
    "I": {"]": "", ",": "VI"},  # remaining array items
}


def extract_first_tokens(text: str, keys: Collection[str]) -> str:
    """Extract an array with the first token of each key's value, using the token ``null`` for missing keys.

    Returns null unless the text is one JSON object. Only top-level keys are matched; duplicate keys use the last value.
    """
    parse_table = ", ".join(
        f"'{symbol}{token}', '{next_symbols}'"
        for symbol, productions in _GRAMMAR.items()
        for token, next_symbols in productions.items()
    )
    token_type = """if(contains('"[]{}:,', left(token, 1)), left(token, 1), '0')"""
    keys_array = f"array({', '.join(map(repr, keys))})"
    next_state = f"""if(at.expected IS NULL, at, named_struct(
        'expected', try_element_at(map({parse_table}), left(at.expected, 1) || {token_type}) || substr(at.expected, 2),
        'slot', if(at.expected IN ('O', 'K'), array_position({keys_array}, {_parse_string_token('token')}) - 1, at.slot),
        'found', if(at.expected = 'VM', transform(at.found, (old, slot) -> if(slot = at.slot, token, old)), at.found)
    ))"""
    first_tokens = f"""aggregate(
        regexp_extract_all({text}, r'{_TOKEN_PATTERN}', 0),
        named_struct('expected', 'V', 'slot', -1L, 'found', array_repeat('null', {len(keys)})),
        (at, token) -> {next_state},
        at -> if(at.expected = '', at.found, NULL)
    )"""
    return rf"if({text} RLIKE r'\A{_WHITESPACE_PATTERN}[{{](?:{_WHITESPACE_PATTERN}{_TOKEN_PATTERN})*+(?<=[}}]){_WHITESPACE_PATTERN}\z', {first_tokens}, NULL)"


def token_as_text(token: str, sql_type: str) -> str:
    """Format a token for ``parse_text``, following the same rules as ``json_value_as_text``."""
    text = (
        json_time_as_text(_parse_string_token(token))
        if sql_type == "timestamp"
        else token
    )
    return f"if({token} = 'null', '', {text})"


def unquote_token(token: str) -> str:
    """Decode a string token, leaving any other token unchanged."""
    return f"coalesce({_parse_string_token(token)}, {token})"


def _parse_string_token(token: str) -> str:
    return f"""if(startswith({token}, '"'), string(try_parse_json({token})), NULL)"""
