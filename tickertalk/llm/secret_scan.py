"""Detect and mask credentials in text using only built-in column expressions.

Each row is processed independently, so a scan needs no shuffle and no Python worker. Three regexes match
known secret formats. Other secrets are detected by sliding a window over each long run of a character
class and updating its Shannon entropy incrementally.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tickertalk.functions.arrays import let

# Known secret formats: a value assigned to a credential keyword, a cloud access key id, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 8
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
MIN_ACCESS_KEY_LENGTH = 16
HEX_KEY_PATTERN = r"[0-9a-f]{32,}"

# Common false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[a-z_/+-])++$",  # concatenated or camel-case words
    r"^(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)?+(?:[_/+-]|$))++$",  # numbers, constants, slugs and paths
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|0123456789|abcdefgh",  # placeholders and sequential characters
)

MASK = "[SECRET]"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet used to encode keys, and its entropy threshold in bits per character."""

    alphabet: str
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, 3.0),
    CharacterClass(string.ascii_uppercase + string.digits, 3.5),
    CharacterClass(string.ascii_lowercase + string.digits, 3.5),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", 3.8),
)


@dataclass(frozen=True)
class EntropyRule:
    """Flags a character-class run if any window meets the entropy threshold and the run is not allow-listed."""

    window: int = 20
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def find_secrets(
    text: Column | str,
    rule: EntropyRule = EntropyRule(),
    whole_assignments: bool = False,
) -> Column:
    """Return all secrets in the text as an array of `kind`, `start` and exclusive `end`, with offsets in code points.

    The kinds are `assign` (the assigned value), `access`, `hex` and `entropy`. Spans are sorted by start
    and then by kind in that order, and spans of different kinds may overlap. The allow-list suppresses
    `entropy` spans only. Null or empty text yields an empty array. Other columns and rows do not affect the result.

    With `whole_assignments`, an `assign` span starts at the credential keyword instead of at its value.
    """
    text = coalesce(text, lit(""))
    assignments = _find_assignments(text, whole_assignments)

    def collect_spans(candidates: Column) -> Column:
        entropy_candidates = F.filter(
            candidates, lambda candidate: ~_is_allowed(candidate["value"], rule)
        )
        matches_by_kind = {
            "assign": assignments,
            "access": _find_matches_within(candidates, ACCESS_KEY_PATTERN),
            "hex": _find_matches_within(candidates, HEX_KEY_PATTERN),
            "entropy": let(
                entropy_candidates,
                lambda strings: _find_high_entropy_runs(strings, rule),
            ),
        }
        return concat(
            *(
                _to_labelled_spans(matches, rank, kind)
                for rank, (kind, matches) in enumerate(matches_by_kind.items())
            )
        )

    # Prefilter in a single pass to the few strings long enough to be an `access`, `hex` or `entropy` match.
    char_pattern = _char_class_pattern(
        string.ascii_letters
        + string.digits
        + "".join(char_class.alphabet for char_class in rule.classes)
    )
    candidates = _find_matches(
        text,
        f"(?<!{char_pattern}){char_pattern}{{{min(rule.window, MIN_ACCESS_KEY_LENGTH)},}}",
    )
    spans = sort_array(let(candidates, collect_spans))
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def mask_secrets(
    text: Column | str, rule: EntropyRule = EntropyRule(), mask: str = MASK
) -> Column:
    """Replace each contiguous range of secrets with one mask. Nulls and texts without secrets are unchanged."""
    text = col(text) if isinstance(text, str) else text

    def apply_mask(spans: Column) -> Column:
        # Keep the text between the running maximum end offset and the start of the next span.
        max_ends = array_prepend(_scan(spans["end"], greatest), 0)
        gaps = zip_with(
            max_ends,
            array_append(spans["start"], length(text)),
            lambda start, end: array(start, end),
        )
        boundary_indices = array(lit(0), size(spans))
        gaps = F.filter(
            gaps,
            lambda gap, index: (gap[0] < gap[1])
            | array_contains(boundary_indices, index),
        )

        def extract_gaps(characters: Column) -> Column:
            return transform(
                gaps,
                lambda gap: array_join(
                    F.slice(characters, gap[0] + 1, gap[1] - gap[0]), ""
                ),
            )

        return when(size(spans) == 0, text).otherwise(
            array_join(let(split(text, ""), extract_gaps), mask)
        )

    return let(find_secrets(text, rule), apply_mask)


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run at least `window` long.

    For character counts `n`, a window's entropy is `log2(window) - sum(n log2 n) / window`.
    The sum is updated with precomputed deltas for the incoming and outgoing characters.
    """
    terms = [count * math.log2(count or 1) for count in range(window + 1)]
    deltas = lit(
        [0.0, *(terms[count] - terms[count - 1] for count in range(1, window + 1))]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_window_total(codes: Column) -> Column:
        def advance_window(acc: Column, index: Column) -> Column:
            incoming = codes[index]
            outgoing = get(codes, index - window)
            counts = transform(
                acc["counts"],
                lambda count, code: count
                + (code == incoming).cast("int")
                - code.eqNullSafe(outgoing).cast("int"),
            )
            increment = deltas[
                acc["counts"][incoming] + (~incoming.eqNullSafe(outgoing)).cast("int")
            ]
            total = (
                acc["total"]
                + increment
                - coalesce(get(deltas, get(acc["counts"], outgoing)), lit(0.0))
            )
            return make_state(
                counts, total, least(acc["least"], when(index >= window - 1, total))
            )

        initial_state = make_state(
            array_repeat(lit(0), len(alphabet)), lit(0.0), lit(math.inf)
        )
        return aggregate(
            sequence(lit(0), size(codes) - 1), initial_state, advance_window
        )["least"]

    codes = transform(
        split(run, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    return math.log2(window) - let(codes, find_min_window_total) / window


def _find_assignments(text: Column, whole_assignments: bool) -> Column:
    def has_long_value(match: Column) -> Column:
        value = (
            regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2)
            if whole_assignments
            else match["value"]
        )
        return length(value) >= MIN_ASSIGNED_VALUE_LENGTH

    return F.filter(
        _find_matches(text, ASSIGNMENT_PATTERN, 0 if whole_assignments else 2),
        has_long_value,
    )


def _find_high_entropy_runs(candidates: Column, rule: EntropyRule) -> Column:
    def find_runs_for_class(char_class: CharacterClass) -> Column:
        def is_likely_secret(run: Column) -> Column:
            entropy = max_window_entropy(run["value"], char_class.alphabet, rule.window)
            return ~_is_allowed(run["value"], rule) & (entropy >= char_class.min_bits)

        return F.filter(
            _find_matches_within(
                candidates,
                f"{_char_class_pattern(char_class.alphabet)}{{{rule.window},}}",
            ),
            is_likely_secret,
        )

    return array_distinct(
        concat(F.slice(candidates, 1, 0), *map(find_runs_for_class, rule.classes))
    )


def _is_allowed(value: Column, rule: EntropyRule) -> Column:
    return (
        value.rlike("|".join(f"(?:{pattern})" for pattern in rule.allow_list))
        if rule.allow_list
        else lit(False)
    )


def _char_class_pattern(alphabet: str) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]"


def _to_labelled_spans(matches: Column, rank: int, kind: str) -> Column:
    def to_span(match: Column) -> Column:
        start = match["start"].alias("start")
        end = (match["start"] + length(match["value"])).alias("end")
        return struct(start, lit(rank).alias("rank"), end, lit(kind).alias("kind"))

    return transform(matches, to_span)


def _find_matches(
    text: Column, pattern: str, group: int = 0, origin: Column | int = 0
) -> Column:
    """Return the `start` and `value` of `group` for each leftmost, non-overlapping match. The group must end the match.

    Spark returns the matches and the gaps between them, so offsets are derived from their cumulative lengths.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) == 0, matches).otherwise(
            F.slice(split(text, pattern), 1, size(matches))
        )
        ends = _scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            lambda a, b: a + b,
        )
        values = (
            transform(matches, lambda match: regexp_extract(match, pattern, group))
            if group
            else matches
        )
        return zip_with(
            values,
            ends,
            lambda value, end: struct(
                (origin + end - length(value)).alias("start"), value.alias("value")
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _find_matches_within(candidates: Column, pattern: str) -> Column:
    matching_candidates = F.filter(
        candidates, lambda candidate: candidate["value"].rlike(pattern)
    )
    return flatten(
        transform(
            matching_candidates,
            lambda candidate: _find_matches(
                candidate["value"], pattern, origin=candidate["start"]
            ),
        )
    )


def _scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers. Doubling the stride each pass avoids quadratic copying."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda value, index: combine(
                value, coalesce(get(acc, index - stride), lit(0))
            ),
        )

    def get_stride_exponents(values: Column) -> Column:
        return sequence(lit(0), log2(size(values) + 1).cast("int"))

    return let(
        numbers,
        lambda values: aggregate(get_stride_exponents(values), values, scan_step),
    )
