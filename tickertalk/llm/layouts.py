"""Group each host's pages by layout, so that both rare and common layouts get a template.

A page's skeleton is its set of structural features. Pages share a layout if their skeletons match on all
features that recur on the host, so an id or class used by a single page does not create a separate layout.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_distinct,
    explode,
    struct,
    when,
    xxhash64,
)

from tickertalk.llm.markup import CONTAINER_TAGS, HEADING_TAGS, Page, hash_path_token
from tickertalk.llm.tables import skew_safe_join, checkpoint_narrow

# The root feature, present on every page.
_ROOT = 0


def extract_layout_features(page: Page) -> list[int]:
    """Return the distinct hashes of container paths and of headline and top-level column positions."""
    paths, features = {page.root: _ROOT}, {_ROOT}
    for element in page.elements[1:]:
        if not element.furniture:
            parent = element.parent.container
            if element.tag in CONTAINER_TAGS:
                paths[element] = hash_path_token(element.name, paths[parent])
                features.add(paths[element])
                if (
                    element.end - element.first > 1
                    and parent.end - parent.first == len(page.blocks)
                ):
                    features.add(element.token)
            elif element.tag == "h1":
                features.add(element.token)
    return sorted(features)


def compute_article_fingerprint(page: Page) -> int | None:
    """Hash the headings to identify versions of the same article. Return None if no headline is followed by prose."""
    for next_index, (block, next_block) in enumerate(pairwise(page.blocks), 1):
        is_prose = next_block.prose and not next_block.element.furniture
        if (
            block.element.tag == "h1"
            and is_prose
            and block.element.container.holds(next_index)
        ):
            return hash_path_token(
                str([b.token for b in page.blocks if b.element.tag in HEADING_TAGS])
            )
    return None


def assign_layouts(pages: DataFrame, min_pages: int) -> tuple[DataFrame, DataFrame]:
    """Return two mappings from `skeleton` to `layout`: its assigned layout, and all layouts it is used to train.

    Expects `host`, `skeleton`, `parts` (layout features) and `story` (article fingerprint). A layout requires
    `min_pages` distinct articles, since text shared by versions of one article would be mistaken for a template.
    A page whose layout is below that threshold falls back to all pages that share its rarest recurring feature.
    """
    article_count = count_distinct("story").alias("stories")
    has_min_articles = col("stories") >= min_pages
    page_features = pages.select(
        "host", "skeleton", "story", explode("parts").alias("part")
    )
    page_features = page_features.withColumns(
        {"is_root": col("part") == _ROOT, "part": xxhash64("host", "part")}
    )
    recurring_features = (
        page_features.groupBy("part", "is_root")
        .agg(article_count)
        .filter(has_min_articles | col("is_root"))
    )
    skeleton_features = checkpoint_narrow(
        skew_safe_join(
            page_features.select("skeleton", "part").distinct(),
            recurring_features,
            "part",
        ),
        "parts",
    )

    shapes = skeleton_features.groupBy("skeleton").agg(
        bit_xor(xxhash64("part")).alias("shape"),
        F.min(struct("stories", "is_root", "part"))["part"].alias("rarest"),
    )
    shapes = checkpoint_narrow(shapes, "shapes")
    shape_counts = (
        pages.select("skeleton", "story")
        .join(shapes, "skeleton")
        .groupBy("shape")
        .agg(article_count)
    )
    layout = (
        when(has_min_articles, col("shape")).otherwise(col("rarest")).alias("layout")
    )
    assigned_layouts = checkpoint_narrow(
        skew_safe_join(shapes, shape_counts, "shape").select("skeleton", layout),
        "layouts",
    )
    fallback_layouts = skew_safe_join(
        skeleton_features.selectExpr("skeleton", "part AS layout"),
        assigned_layouts.select("layout").distinct(),
        "layout",
    )
    return assigned_layouts, checkpoint_narrow(
        assigned_layouts.unionByName(fallback_layouts).distinct(), "taught"
    )
