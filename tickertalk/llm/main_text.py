"""Extract the main text of web pages by locating the article's container and removing template text."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lower, regexp_extract

from tickertalk.llm.markup import HEADING_TAGS, Block, Element, Page
from tickertalk.llm.templates import Template, parse_templates, with_template

_HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*+)"
# Blocks with the same DOM path count as a link list if less than this fraction of their text is outside links.
_MIN_PROSE_RATIO = 0.25


def extract_main_text(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.2
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` for each (`page_id`, `url`, `html`) row.

    The text contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. It is never truncated. Null or empty HTML and boilerplate-only pages yield an empty
    string. A page with no host, or whose host has too few pages for a template, is treated as a single slot and
    extracted using only its own markup. Rows with null or duplicate ids are processed normally, ties between
    slots go to the earlier one, other columns are ignored, and empty input produces empty output.
    """
    pages = pages.select(
        "page_id",
        "url",
        "html",
        lower(regexp_extract("url", _HOST_PATTERN, 1)).alias("host"),
    )

    @arrow_udf("string")
    def extract_text_udf(sources: pa.Array, templates: pa.Array) -> pa.Array:
        pairs = zip(sources, parse_templates(templates), strict=True)
        return pa.array(
            [
                extract_article_text(Page(source.as_py() or ""), template)
                for source, template in pairs
            ],
            pa.string(),
        )

    pages_with_template = with_template(pages, min_pages, min_share)
    return pages_with_template.select(
        "page_id", "url", extract_text_udf("html", "template").alias("text")
    )


def extract_article_text(page: Page, template: Template) -> str:
    """Return the headline followed by the article's blocks, excluding template text and boilerplate.

    An explicit `<article>` is kept in full, except for any comment thread after its body. Otherwise the
    article is the main slot with its link lists removed.
    """
    scope = _find_declared_article(page)
    candidates = {index: page.blocks[index] for index in range(scope.first, scope.end)}
    candidates = {
        index: block
        for index, block in candidates.items()
        if not block.element.furniture
    }
    prose_blocks = _drop_link_lists(candidates)
    template_indices = {
        index for index, block in candidates.items() if block.token in template.classes
    }
    if scope.tag == "article" and template_indices.issuperset(prose_blocks):
        # The host serves the same article on many pages, so its text was misclassified as template text.
        template_indices -= prose_blocks.keys()
    content_blocks = {
        index: block
        for index, block in prose_blocks.items()
        if index not in template_indices
    }

    headline_indices = {
        index
        for index in range(len(page.blocks))
        if _is_headline(page, index, scope, template)
    }
    containers = _select_article_containers(
        _compute_slot_weights(page, scope, content_blocks, template),
        template,
        headline_indices,
    )
    if scope.tag == "article":
        selected_indices = (
            candidates.keys()
            - template_indices
            - _find_comment_blocks(page, scope, containers[-1].end, template)
        )
    else:
        selected_indices = {
            index
            for index in content_blocks
            if containers[0].first <= index < containers[-1].end
        }
        if len(containers) > 1 and (parent := containers[0].parent).tag not in (
            "html",
            "body",
        ):
            selected_indices |= {
                index
                for index, block in content_blocks.items()
                if _is_article_or_section(block.element.container, parent)
            }
    start = min(selected_indices, default=containers[0].first)
    selected_indices.update(
        [index for index in headline_indices if index <= start][-1:]
    )
    return "\n".join(page.blocks[index].text for index in sorted(selected_indices))


def _find_declared_article(page: Page) -> Element:
    """Return, in order of preference, an `<article>` with a headline, the only `<article>`, `<main>`, or the root."""
    articles, enclosing_article = [], {}
    for element in page.elements:
        if element.tag == "article" and not element.furniture:
            articles.append(element)
        enclosing_article[element] = (
            element
            if element in articles[-1:]
            else enclosing_article.get(element.parent)
        )
        if element.tag == "h1" and enclosing_article[element]:
            return enclosing_article[element]
    if len(articles) == 1:
        return articles[0]
    return next(
        (
            element
            for element in page.elements
            if element.tag == "main" and not element.furniture
        ),
        page.root,
    )


def _drop_link_lists(blocks: dict[int, Block]) -> dict[int, Block]:
    """Drop blocks on paths with high link density. Linked headings are kept unless in a list item, as teasers are."""
    prose_margin = Counter()
    for block in blocks.values():
        prose_margin[block.element.token] += block.prose - _MIN_PROSE_RATIO * len(
            block.text
        )

    def should_keep(element: Element) -> bool:
        return prose_margin[element.token] >= 0 or (
            element.tag in HEADING_TAGS and element.parent.tag != "li"
        )

    return {
        index: block for index, block in blocks.items() if should_keep(block.element)
    }


def _find_comment_blocks(
    page: Page, article: Element, body_end: int, template: Template
) -> set[int]:
    """Return block indices of repeated slots in a separate container after the body, with names unused in the body."""
    descendants = [
        element
        for element in page.elements
        if article.holds(element.first) and element is not article
    ]
    counts = Counter(element.token for element in descendants)
    repeated_tokens = template.repeated | {
        token for token, count in counts.items() if count > 1
    }
    body_names = {element.name for element in descendants if element.first < body_end}
    comment_indices = set()
    for element in descendants:
        if (
            element.tag in ("div", "article")
            and element.token in repeated_tokens
            and element.name not in body_names
        ):
            thread = element.parent.container
            if thread.first >= body_end and thread.token not in repeated_tokens:
                comment_indices.update(range(element.first, element.end))
    return comment_indices


def _compute_slot_weights(
    page: Page, scope: Element, content_blocks: dict[int, Block], template: Template
) -> dict[Element, float]:
    """Map each template container (slot) on this page to its host-level weight.

    If the scope itself has the highest weight, the template does not cover this layout, so fall back to
    weighting the page's own containers by prose length.
    """
    known_kinds = {
        element.kind for element in page.elements if element.token in template.classes
    }
    element_to_slot = {scope: scope}
    for element in page.elements:
        if element.parent in element_to_slot and not element.furniture:
            is_slot = (
                element.container is element
                and element.kind in known_kinds
                and element.tag != "body"
            )
            element_to_slot[element] = (
                element if is_slot else element_to_slot[element.parent]
            )

    weights = {
        slot: template.weights.get(slot.token, 0.0) for slot in element_to_slot.values()
    }
    fallback_weights = Counter()
    for block in content_blocks.values():
        container = block.element.container
        if container.token not in template.classes or container.tag == "body":
            weights[element_to_slot[container]] += block.prose
        if element_to_slot[container] is scope:
            fallback_weights[container] += block.prose
    return (
        fallback_weights
        if fallback_weights and max(weights, key=weights.get) is scope
        else weights
    )


def _select_article_containers(
    weights: dict[Element, float], template: Template, headline_indices: set[int]
) -> list[Element]:
    """Return the highest-scoring slot or group of same-kind sibling slots. A leading headline doubles the score."""
    sibling_groups = defaultdict(list)
    for slot in weights:
        sibling_groups[slot.parent, slot.kind].append(slot)

    def select_related_siblings(siblings: list[Element]) -> list[Element]:
        """Drop low-weight unnamed siblings as layout columns, unless they are a varying number of single paragraphs."""
        classes = {template.classes.get(sibling.token) for sibling in siblings}
        are_paragraphs = all(
            sibling.end - sibling.first <= 1 for sibling in siblings
        ) and (len(classes) > 1 or None in classes)
        if are_paragraphs or siblings[0].token == siblings[-1].token:
            return siblings
        max_weight = max(weights[sibling] for sibling in siblings)
        return [sibling for sibling in siblings if 2 * weights[sibling] >= max_weight]

    def score_group(containers: list[Element]) -> float:
        """Score a group, counting each template weight once since it already covers all containers on that path."""
        distinct_weights = {
            (
                container.token if container.token in template.classes else container
            ): weights[container]
            for container in containers
        }
        has_headline = not {containers[0].first - 1, containers[0].first}.isdisjoint(
            headline_indices
        )
        return (
            sum(distinct_weights.values())
            / math.sqrt(len(distinct_weights))
            * (1 + has_headline)
        )

    return max(map(select_related_siblings, sibling_groups.values()), key=score_group)


def _is_article_or_section(container: Element, article: Element) -> bool:
    return container is article or (
        container.tag == "section" and container.parent is article
    )


def _is_headline(page: Page, index: int, scope: Element, template: Template) -> bool:
    """Return whether the block is an `<h1>` that varies across pages. Without a template, exclude the site header."""
    if (block := page.blocks[index]).element.tag != "h1":
        return False
    if block.element.token in template.classes:
        return block.token not in template.classes
    return not block.element.furniture or (
        scope is not page.root and scope.holds(index)
    )
