"""The wire format: one JSON object per line, with `title`, `created_utc` and `text`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    lit,
    schema_of_variant,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from tickertalk.functions.exact_json import (
    bind_variable,
    decode_json_string,
    extract_json_members,
)

# Spark's JSON reader accepts single quotes and NaN by default.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

WIRE_POST_SCHEMA = "title string, created_utc double, text string"

# Matches strings that may be a number, array or object re-serialized by Spark's parser.
_RESERIALIZED_PATTERN = r"""^(?:[-0-9.E]++$|"-?Infinity"$|\[[-0-9"tfn\[{]|\{")"""


def encode_post(*extra_columns: Column | str) -> Column:
    """Serialize a feed row as one JSON line. Nulls and non-finite times are written as null."""
    created_utc = when(F.abs("created_utc") < float("inf"), col("created_utc"))
    post = struct(
        "title",
        created_utc.alias("created_utc"),
        col("selftext").alias("text"),
        *extra_columns,
    )
    return to_json(post, {"ignoreNullFields": "false"})


def is_single_json_value(line: Column | str) -> Column:
    """Check whether the line is exactly one strict JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the line is parsed as the
    first element of an array whose second and last element must be a sentinel that the line cannot contain.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(lit("["), line, lit(","), sentinel, lit("]"))
    elements = from_json(wrapped, "array<string>", STRICT_JSON_OPTIONS)
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def parse_post_fast(line: Column | str) -> Column:
    """Parse the post fields with Spark's JSON parser. `created_utc` is a variant, to distinguish "5" from 5."""
    return from_json(
        line,
        "title string, created_utc variant, text string, unreadable string",
        STRICT_JSON_OPTIONS,
    )


def validate_post(line_column: str, parsed: Column) -> Column:
    """Validate a non-blank line and return its `title`, `created_utc` and `text`, or a rejection `reason`.

    `parsed` is the line's `parse_post_fast` result, which is used if it is unambiguously a valid post. All other
    lines fall back to the exact parser, so Spark's parser limits and re-serialization never affect the result.
    """
    time_type = coalesce(schema_of_variant(parsed["created_utc"]), lit("VOID"))
    is_unambiguous = parsed["unreadable"].isNull() & time_type.rlike(
        "^(VOID|BIGINT|DOUBLE|DECIMAL)"
    )
    for field in ("title", "text"):
        is_unambiguous &= parsed[field].isNull() | ~parsed[field].rlike(
            _RESERIALIZED_PATTERN
        )
    post = struct(
        parsed["title"].alias("title"),
        try_variant_get(parsed["created_utc"], "$", "double").alias("created_utc"),
        parsed["text"].alias("text"),
        lit(None).cast("string").alias("reason"),
    )
    is_single_object = col(line_column).rlike(r"^\s*\{") & is_single_json_value(
        line_column
    )
    return when(is_unambiguous & is_single_object, post).otherwise(
        _validate_post_exact(line_column)
    )


def _validate_post_exact(line_column: str) -> Column:
    def decode_text(member: str) -> str:
        return f"""if({member} LIKE '"%', {decode_json_string(member)}, if({member} = 'null', NULL, {member}))"""

    reason_sql = f"""CASE WHEN NOT found.is_valid THEN 'bad_json' WHEN {line_column} NOT RLIKE r'^\\s*[{{]' THEN 'not_object'
        WHEN found.created_utc NOT RLIKE '^[-0-9n]' THEN 'bad_time' END"""
    post_sql = f"""struct({decode_text("found.title")} AS title, try_cast(found.created_utc AS double) AS created_utc,
        {decode_text("found.text")} AS text, {reason_sql} AS reason)"""
    return expr(
        bind_variable(
            "found",
            extract_json_members(line_column, ("title", "created_utc", "text")),
            post_sql,
        )
    )
