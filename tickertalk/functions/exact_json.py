"""Extract selected members of a JSON object verbatim.

Spark's JSON parser is fast, but it normalizes numbers and rejects very long or deeply nested values. These
expressions have no such limits but are much slower, so use them only as a fallback for lines that need them.
They are built as SQL strings, which is far faster than building the same expression through the Column API.
"""

from collections.abc import Sequence

from tickertalk.functions.text import quote_sql_string

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_TOKEN = rf"{_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,]"
_TOKEN_SEQUENCE = rf"\A(?:[ \t\r\n]++|{_TOKEN})*+\z"
# A chunk of string content that does not split an escape sequence or a surrogate pair.
_STRING_CHUNK = r"(?:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.){1,1000000}+"

# Shift-reduce rules. Tokens are pushed onto a stack as symbols: s is a string, v is any other value, and
# < and ( are an open object and an open array after a comma. Only valid JSON reduces to a single value.
_REDUCTIONS = {
    r"(?:\{|[{<]s:[sv])\}$|(?:\[|[\[(][sv])\]$": "v",
    r"[{<]s:[sv],$": "<",
    r"[\[(][sv],$": "(",
}


def bind_variable(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def decode_json_string(token: str) -> str:
    """Build SQL that decodes a JSON string token of any length."""
    chunks = f"regexp_extract_all(substr({token}, 2, length({token}) - 2), {quote_sql_string(_STRING_CHUNK)}, 0)"
    return f"""array_join(transform({chunks}, piece -> from_json('["' || piece || '"]', 'array<string>')[0]), '')"""


def extract_json_members(line: str, names: Sequence[str]) -> str:
    """Build SQL for a struct of `is_valid` and the raw JSON of each named top-level member.

    Whitespace between tokens is removed. For duplicate keys, the last occurrence is used.
    """
    next_stack = """seen.stack || if(token LIKE '"%', 's', if(contains('[]{}:,', token), token, 'v'))"""
    for pattern, symbol in _REDUCTIONS.items():
        next_stack = (
            f"regexp_replace({next_stack}, {quote_sql_string(pattern)}, '{symbol}')"
        )
    is_top_level_key = """seen.stack IN ('{', '<') AND token LIKE '"%'"""
    state_fields = {
        "stack": next_stack,
        "place": "seen.place + 1",
        "key": f"if({is_top_level_key}, {decode_json_string('token')}, seen.key)",
        "start": f"if({is_top_level_key}, seen.place + 2, seen.start)",
    }
    member_json = "array_join(slice(tokens, seen.start, seen.place - seen.start), '')"
    for name in names:
        state_fields[name] = (
            f"if(seen.stack RLIKE '^[{{<]s:[sv]$' AND seen.key = '{name}', {member_json}, seen.{name})"
        )
    next_state = f"struct({', '.join(f'{expr} AS {name}' for name, expr in state_fields.items())})"
    null_members = ", ".join(f"string(NULL) AS {name}" for name in names)
    initial_state = (
        f"struct('' AS stack, 1 AS place, '' AS key, 1 AS start, {null_members})"
    )
    result = f"struct(seen.stack IN ('s', 'v') AS is_valid, {', '.join(f'seen.{name} AS {name}' for name in names)})"
    tokens = f"if({line} RLIKE {quote_sql_string(_TOKEN_SEQUENCE)}, regexp_extract_all({line}, {quote_sql_string(_TOKEN)}, 0), array())"
    return bind_variable(
        "tokens",
        tokens,
        f"aggregate(tokens, {initial_state}, (seen, token) -> {next_state}, seen -> {result})",
    )
