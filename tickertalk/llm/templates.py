"""Infer the page template for each of a host's layouts from token equivalence classes.

Based on Arasu and Garcia-Molina (2003), "Extracting structured data from web pages". A token is a start tag,
an end tag or a text block, qualified by its DOM path. Tokens emitted by the same template fragment
occur equally often on every page, so frequent tokens are grouped by their occurrence vectors. A class is
valid if its tokens are consistently ordered and its spans nest with those of the other classes. Valid classes
form the template, and the content between their tokens is slot data.

No task loads a whole host: occurrence vectors are aggregated into hashes, and pages vote on validity.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tickertalk.llm.layouts import (
    assign_layouts,
    extract_layout_features,
    compute_article_fingerprint,
)
from tickertalk.llm.markup import CONTAINER_TAGS, Block, Page, hash_path_token
from tickertalk.llm.tables import checkpoint_to_storage
from tickertalk.operators.joins import fits_broadcast

_OUTLINE_SCHEMA = "host string, page long, tokens array<long>, marks array<long>, parts array<long>, story long"
# Tag type codes used in `marks`. Text tokens store their prose character count instead.
_OPENS, _CLOSES, _OTHER_TAG = -1, -2, -3
# Minimum fraction of a class's pages on which it must be ordered and nested, allowing for malformed pages.
_MIN_AGREEMENT = 0.9


class Template(NamedTuple):
    """The equivalence class of each template token, and the slot weight of each container's start token.

    A weight is the geometric mean of the slot's prose length per page and per occurrence, so many short
    comments do not outweigh an article, while an article split into many sections still scores highly.
    The `repeated` tokens occur more than once on at least one page.
    """

    classes: dict[int, int]
    weights: dict[int, float]
    repeated: set[int]

    @classmethod
    def parse(cls, template_json: str | None) -> "Template":
        entries = json.loads(template_json or "[]")
        classes, weights = (
            {entry["token"]: entry[field] for entry in entries}
            for field in ("class", "weight")
        )
        return cls(
            classes, weights, {entry["token"] for entry in entries if entry["repeats"]}
        )


def with_template(
    pages: DataFrame, min_pages: int = 4, min_page_fraction: float = 0.2
) -> DataFrame:
    """Add the layout's `template` to rows of `host` and `html`, as JSON for `Template.parse`, or null if it has none."""

    @arrow_udf("array<long>")
    def layout_features_udf(sources: pa.Array) -> pa.Array:
        return pa.array(
            [extract_layout_features(Page(source.as_py() or "")) for source in sources],
            pa.list_(pa.int64()),
        )

    outlines = (
        pages.filter("host != ''")
        .select("host", "html")
        .mapInArrow(_extract_outlines, _OUTLINE_SCHEMA)
    )
    outlines = outlines.withColumns(
        {"skeleton": xxhash64("host", "parts"), "story": coalesce("story", "page")}
    )
    outlines = checkpoint_to_storage(outlines, "pages")
    layouts, training_layouts = assign_layouts(outlines, min_pages)
    templates = infer_templates(
        _left_join_lookup(outlines, training_layouts, "skeleton"),
        min_pages,
        min_page_fraction,
    )
    pages = pages.withColumn("skeleton", xxhash64("host", layout_features_udf("html")))
    return _left_join_lookup(
        _left_join_lookup(pages, layouts, "skeleton"), templates, "layout"
    ).drop("skeleton", "layout")


def infer_templates(
    outlines: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Infer a `template` for each `layout` from its page outlines, omitting layouts that have none.

    A class must occur on at least `min_pages` pages and `min_page_fraction` of its layout's pages, which also caps a
    template at `1 / min_page_fraction` times the average page size. Pages with identical prose are deduplicated.
    """
    outlines = outlines.groupBy("layout", "page").agg(
        F.min(struct("tokens", "marks")).alias("outline")
    )
    outlines = checkpoint_to_storage(
        outlines.select("layout", "page", "outline.*"), "outlines"
    )
    candidates = checkpoint_to_storage(
        _find_frequent_classes(outlines, min_pages, min_page_fraction), "classes"
    )

    votes = _aggregate_by_layout(outlines, candidates, _class_order_votes).toDF(
        "layout", "class", "order", "pages"
    )
    top_order_votes = F.max(when(col("order") != 0, col("pages")))
    class_validity = votes.groupBy("layout", "class").agg(
        (top_order_votes >= _MIN_AGREEMENT * F.sum("pages")).alias("is_valid")
    )
    valid_tokens = checkpoint_to_storage(
        candidates.join(
            class_validity.filter("is_valid"), ["layout", "class"], "left_semi"
        ),
        "template",
    )

    slots = _aggregate_by_layout(outlines, valid_tokens, _measure_slot_prose).toDF(
        "layout", "class", "token", "prose"
    )
    weight = coalesce(expr("prose / sqrt(double(occurrences) * support)"), lit(0.0))
    return _build_layout_templates(
        valid_tokens.join(slots, ["layout", "class", "token"], "left").withColumn(
            "weight", weight
        )
    )


def _left_join_lookup(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join a lookup table, broadcasting it if it fits. Otherwise, rely on Spark to split skewed keys."""
    return df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        join_key,
        "left",
    )


def parse_templates(column: pa.Array) -> list[Template]:
    encoded = column.fill_null("").dictionary_encode()
    distinct_templates = [
        Template.parse(template_json)
        for template_json in encoded.dictionary.to_pylist()
    ]
    return [distinct_templates[code] for code in encoded.indices.to_numpy()]


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = (Page(source.as_py() or "") for source in batch["html"])
        rows = [
            (
                *outline(page),
                extract_layout_features(page),
                compute_article_fingerprint(page),
            )
            for page in pages
        ]
        *columns, article_fingerprints = zip(*rows, strict=True)
        columns = [
            batch["host"],
            *map(list, columns),
            pa.array(article_fingerprints, pa.int64()),
        ]
        yield pa.record_batch(
            columns, ["host", "page", "tokens", "marks", "parts", "story"]
        )


def outline(page: Page) -> tuple[int, list[int], list[int]]:
    """Return a hash of the page's prose, its tokens in order, and their marks (tag type or prose length)."""
    tokens, marks, seen_elements = [], [], set()
    for item in page.outline:
        if isinstance(item, Block):
            tokens.append(item.token)
            marks.append(0 if item.element.furniture else item.prose)
        else:
            tokens.append(~item.token if item in seen_elements else item.token)
            marks.append(
                _OTHER_TAG
                if item.tag not in CONTAINER_TAGS
                else _CLOSES if item in seen_elements else _OPENS
            )
            seen_elements.add(item)
    return (
        hash_path_token(
            str([token for token, mark in zip(tokens, marks, strict=True) if mark > 0])
        ),
        tokens,
        marks,
    )


def _find_frequent_classes(
    outlines: DataFrame, min_pages: int, min_page_fraction: float
) -> DataFrame:
    """Return the `layout`, `token`, `support`, `occurrences` and `class` of each frequent token.

    Classes without a tag are excluded, because they are frequently repeated text rather than template structure.
    """
    page_tokens = outlines.select(
        "layout", "page", inline(arrays_zip("tokens", "marks"))
    )
    is_tag = (col("marks") < 0).alias("is_tag")
    token_counts = page_tokens.groupBy(
        "layout", "page", col("tokens").alias("token"), is_tag
    ).count()
    vectors = token_counts.groupBy("layout", "token", "is_tag").agg(
        bit_xor(xxhash64("page", "count")).alias("class"),
        count("*").alias("support"),
        F.sum("count").alias("occurrences"),
    )
    frequent_tokens = checkpoint_to_storage(
        vectors.filter(col("support") >= min_pages), "vectors"
    )
    frequent_tokens = frequent_tokens.join(
        checkpoint_to_storage(outlines.groupBy("layout").count(), "sizes"), "layout"
    )
    frequent_tokens = frequent_tokens.filter(
        col("support") >= min_page_fraction * col("count")
    )
    classes_with_tags = frequent_tokens.filter("is_tag").select("layout", "class")
    return frequent_tokens.join(
        classes_with_tags, ["layout", "class"], "left_semi"
    ).drop("is_tag", "count")


def _build_layout_templates(tokens: DataFrame) -> DataFrame:
    is_repeated = (col("occurrences") > col("support")).alias("repeats")
    entries = sort_array(collect_list(struct("token", "class", "weight", is_repeated)))
    return checkpoint_to_storage(
        tokens.groupBy("layout").agg(to_json(entries).alias("template")), "templates"
    )


def _aggregate_by_layout(
    outlines: DataFrame,
    tokens: DataFrame,
    metric_func: Callable[..., Iterable[tuple[int, int, int]]],
) -> DataFrame:
    """Apply `metric_func` to each outline and its classes, summing its `(key, key, amount)` tuples by layout and keys."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = Counter()
            input_columns = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("layout", "tokens", "marks")
            )
            for template, layout, page_tokens, marks in zip(
                parse_templates(batch["template"]), *input_columns, strict=True
            ):
                for first_key, second_key, amount in metric_func(
                    template.classes, page_tokens.tolist(), marks.tolist()
                ):
                    totals[layout, first_key, second_key] += amount
            if totals:
                output_columns = [*zip(*totals, strict=True), totals.values()]
                yield pa.record_batch(
                    list(map(list, output_columns)),
                    ["layout", "first", "second", "amount"],
                )

    templates = _build_layout_templates(tokens.withColumn("weight", lit(0.0)))
    outlines_with_templates = _left_join_lookup(outlines, templates, "layout").filter(
        "template IS NOT NULL"
    )
    partial_sums = outlines_with_templates.mapInArrow(
        aggregate_batches, "layout long, first long, second long, amount long"
    )
    return partial_sums.groupBy("layout", "first", "second").sum("amount")


def _class_order_votes(
    classes: dict[int, int], tokens: list[int], marks: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield one vote per class on the page: the hash of its token order, or 0 if it is unordered or not nested."""
    tokens = [token for token in tokens if token in classes]
    orders = find_class_orders(classes, tokens)
    nested_classes = find_nested_classes(orders, classes, tokens)
    for class_id in {classes[token] for token in tokens}:
        yield class_id, (
            hash_path_token(str(orders[class_id])) if class_id in nested_classes else 0
        ), 1


def find_class_orders(
    classes: dict[int, int], tokens: list[int]
) -> dict[int, list[int]]:
    """Return the token order of each class whose tokens appear as complete repetitions of one sequence."""
    sequences = defaultdict(list)
    for token in tokens:
        sequences[classes[token]].append(token)
    prefixes = {
        class_id: sequence[: len(set(sequence))]
        for class_id, sequence in sequences.items()
    }
    return {
        class_id: prefix
        for class_id, prefix in prefixes.items()
        if sequences[class_id] == prefix * sequences[class_id].count(prefix[0])
    }


def find_nested_classes(
    orders: dict[int, list[int]], classes: dict[int, int], tokens: list[int]
) -> set[int]:
    """Return the ordered classes whose spans each fall between two consecutive tokens of the enclosing class."""
    nested_classes, stack = set(orders), []
    for token in tokens:
        if (class_id := classes[token]) in nested_classes:
            if token == orders[class_id][0]:
                stack.append(class_id)
            while stack[-1] != class_id:
                nested_classes.remove(stack.pop())
            if token == orders[class_id][-1]:
                stack.pop()
    return nested_classes


def _measure_slot_prose(
    classes: dict[int, int], tokens: list[int], marks: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield the prose length of each non-template text block, keyed by its innermost enclosing template container."""
    slot_stack = [None]
    for token, mark in zip(tokens, marks, strict=True):
        if mark == _OPENS:
            slot_stack.append(token if token in classes else slot_stack[-1])
        elif mark == _CLOSES:
            slot_stack.pop()
        elif mark > 0 and token not in classes and slot_stack[-1] is not None:
            yield classes[slot_stack[-1]], slot_stack[-1], mark
