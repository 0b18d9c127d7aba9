"""Tests that article text is extracted exactly from synthetic site layouts."""

import html
import re

import pytest

from tests.llm.support import prose, with_conflicting_columns
from tests.support.tables import assert_same_rows, create_df
from tickertalk.llm.main_text import extract_article_text, extract_main_text
from tickertalk.llm.markup import Page
from tickertalk.llm.queries import page_texts
from tickertalk.llm.tables import load
from tickertalk.llm.templates import Template, find_class_orders, find_nested_classes


def make_links_html(seed: int) -> str:
    return "".join(
        f"<li><a href='/{i}'>{prose(seed + i, 4)}</a>" for i in range(3 + seed % 3)
    )


def nameless_layout(seed: int, title: str, paragraphs: list[str]) -> str:
    """Render a page with no semantic markup and a boilerplate notice among the paragraphs."""
    body = "".join(f"<p>{text}" for text in paragraphs)
    comments = "".join(
        f"<div class=k9><p>{prose(seed * 9 + i, 25)}</p></div>" for i in range(seed % 4)
    )
    return (
        f"<div><h1>The Daily Example</h1><ul>{make_links_html(0)}</ul></div><div>{prose(seed + 700, 12)}</div>"
        f"<div><h1>{title}</h1>{body}<p>Sign up for our letter.</p><ul>{make_links_html(seed)}</ul></div>"
        f"<div><h3>Readers say</h3>{comments}</div><div>{prose(800, 400)}</div>"
    )


def named_layout(seed: int, title: str, paragraphs: list[str]) -> str:
    body = f"<div class='ad-slot'>{prose(seed, 9)}</div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    return (
        f"<body class='has-sidebar post-{seed}'><form id=page><div id=cookieBar>{prose(seed, 30)}</div><main>"
        f"<article><header><h1>{title}</h1><p>By {prose(seed, 2)}</header><div class=entry>{body}</div>"
        f"<section id=comments><article><p>{prose(seed, 500)}</article></section></article></main>"
        f"<aside>{prose(seed, 90)}</aside><button>Top</button></form><script>let end = '</p>';</script>"
    )


def table_layout(seed: int, title: str, paragraphs: list[str]) -> str:
    return f"<TABLE><TR><TD>{prose(seed, 8)}<TD>{'<BR>'.join([title, *paragraphs])}<TR><TD>Since 1999</TABLE>"


def generated_layout(seed: int, title: str, paragraphs: list[str]) -> str:
    """Render a page with numbered or hash-like class names, an optional notice and one div per paragraph."""
    notice = f"<div class=c1><p>{prose(seed, 20)}</p></div>" * (seed % 2)
    body = "".join(f"<div class=x-9ad41f><p>{text}</p></div>" for text in paragraphs)
    comments = "".join(
        f"<div class=c4>{prose(seed * 9 + i, 50)}</div>" for i in range(seed % 5)
    )
    return f"{notice}<div class=c2 id=story-{1000 + seed}><h1>{title}</h1>{body}</div><div class=c3>{comments}</div>"


def bare_layout(seed: int, title: str, paragraphs: list[str]) -> str:
    body = "".join(f"<div>{text}</div>" for text in paragraphs)
    return f"<div id=left>{prose(seed, 60)}</div><div id=right><h1>{title}</h1>{body}</div>"


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )


def test_extracts_articles_from_all_layouts_and_edge_cases(spark):
    rows = []
    for layout in (
        nameless_layout,
        named_layout,
        table_layout,
        generated_layout,
        bare_layout,
    ):
        for seed in range(12):
            lines = [prose(seed + 50, 5)]
            lines += [
                f"{prose(seed * 20 + i, 1 + 15 * seed)} <&>"
                for i in range(1 + seed % 4)
            ]
            title, *paragraphs = (
                html.escape(line).replace(" ", " \n<i></i> ", 2) for line in lines
            )
            url = f"https://{layout.__name__.upper() if seed % 2 else layout.__name__}.example.org/{seed}"
            rows.append(
                (len(rows), url, layout(seed, title, paragraphs), "\n".join(lines))
            )
    long_text = prose(1, 80_000)
    duplicate_html = "<div><p>Served again and again.</p></div>"
    rows += [
        (None, None, None, ""),
        (7, "", "", ""),
        (7, "no address", long_text, long_text),
        rows[0],
    ]
    rows += [
        (
            90,
            f"https://copies.example.org/{i}",
            duplicate_html,
            "Served again and again.",
        )
        for i in range(6)
    ]
    result_df = extract_main_text(create_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )

    # Without semantic markup, correct extraction requires the site template.
    assert extract_article_text(Page(rows[3][2]), Template.parse(None)) != rows[3][3]


def make_article(
    host: str, layout, seed: int, wrapper: str = "{}"
) -> tuple[str, str, str]:
    """Return the URL, HTML and expected text of a short article."""
    lines = [
        prose(seed + 50, 5),
        *(prose(seed * 20 + i, 45) for i in range(2 + seed % 3)),
    ]
    return (
        f"https://{host}.example.org/{seed}",
        wrapper.format(layout(seed, lines[0], lines[1:])),
        "\n".join(lines),
    )


def assert_articles_extracted(spark, articles):
    result_df = extract_main_text(
        create_pages_df(
            spark,
            [
                (page_id, url, source)
                for page_id, (url, source, _) in enumerate(articles)
            ],
        )
    )
    assert_same_rows(
        result_df,
        [(page_id, url, text) for page_id, (url, _, text) in enumerate(articles)],
    )


def test_learns_template_for_each_host_layout_regardless_of_frequency(spark):
    page_counts = {
        nameless_layout: 6,
        named_layout: 90,
        table_layout: 30,
        generated_layout: 12,
        bare_layout: 8,
    }
    layouts = [layout for layout, count in page_counts.items() for _ in range(count)]
    articles = [
        make_article("mixed", layout, seed) for seed, layout in enumerate(layouts)
    ]
    wrapper = "<div id=app><div class=frame><div class=inner>{}</div></div></div>"
    articles += [
        make_article("wrapped", layout, seed, wrapper)
        for seed, layout in enumerate(layouts)
    ]
    articles += [
        make_article("tagged", layout, seed, f"<div id=v{seed}></div>{{}}")
        for seed, layout in enumerate(layouts)
    ]
    articles += [
        make_article(
            "six", nameless_layout, seed, f"<div class=skin{seed // 8}>{{}}</div>"
        )
        for seed in range(48)
    ]
    assert_articles_extracted(spark, articles)


def test_preserves_text_with_optional_blocks_and_article_revisions(spark):
    optional_blocks = [
        "".join(f"<div class=b{bit}></div>" for bit in range(4) if seed >> bit & 1)
        for seed in range(16)
    ]
    articles = [
        make_article("varied", nameless_layout, seed, prefix + "{}")
        for seed, prefix in enumerate(optional_blocks)
    ]
    articles += [make_article("revised", nameless_layout, seed) for seed in range(30)]
    for version in range(5):
        lines = [prose(1, 5), prose(2, 60), prose(900 + version, 8)]
        source = f"<div class=chart></div>{nameless_layout(0, lines[0], lines[1:])}"
        articles.append(
            (f"https://revised.example.org/v{version}", source, "\n".join(lines))
        )
    assert_articles_extracted(spark, articles)


def test_extracts_sample_pages_with_broadcast_disabled(
    spark, nothing_fits, sample_data
):
    expected = []
    for page_id, url, source in load(spark, sample_data, "pages").collect():
        article = re.search("<article>(.*)</article>", source, re.S)[1].replace(
            "<b>", ""
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", article)
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, sample_data), expected)


def test_empty_input(spark):
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    "source, text",
    [
        (
            "a < b &amp;&#x1F600; &copy <b>bo</b>ld<!-- <p>no --> <img alt='>'>end",
            "a < b &😀 © bold end",
        ),
        ("<nav>Home</nav><article></article><footer>Imprint</footer>", ""),
        (
            "<p>seen<span hidden>un<span>se</span>en</span><p style='display: none'>no<p>too<script>x",
            "seen\ntoo",
        ),
        (
            "<article><h2>A</h3><section><p>b</section><ul><li>c<li>d</ul><form>Mail</form></article>",
            "A\nb\nc\nd",
        ),
        (
            "<header><h1>Site</h1></header><div class=text><p>one</p></div></div></p>",
            "one",
        ),
        ("<div>" * 5000 + "deep &#" + "9" * 5000 + ";", "deep �"),
    ],
    ids=[
        "references",
        "furniture only",
        "hidden",
        "article parts",
        "site header",
        "extremes",
    ],
)
def test_extracts_single_page_without_template(source, text):
    assert extract_article_text(Page(source), Template.parse(None)) == text


def test_article_element_keeps_short_blocks_and_links():
    body = [prose(seed, 80) for seed in range(3)]
    source = (
        f"<article><h1>Title</h1><div>Intro</div><div><p>{'<p>'.join(body)}</div>"
        "<h2><a href=#end>Sources</a></h2><ul><li><a href=/1>A report</a></ul><div>Closing</div></article>"
    )
    lines = ["Title", "Intro", *body, "Sources", "A report", "Closing"]
    assert extract_article_text(Page(source), Template.parse(None)).split("\n") == lines


def test_keeps_linked_subheading_and_drops_teaser_list():
    source = "<div><h1>Title</h1><p>one<h2><a href=#b>Part</a></h2><p>two<ul><li><h3><a href=/1>Next</a></ul></div>"
    assert (
        extract_article_text(Page(source), Template.parse(None))
        == "Title\none\nPart\ntwo"
    )


def test_article_element_drops_only_boilerplate_and_comments(spark):
    def render_article(seed: int, title: str, paragraphs: list[str]) -> str:
        intro, *body, closing = paragraphs
        comments = "".join(
            f"<div class=k9>{prose(seed * 9 + i, 25)}</div>" for i in range(seed % 4)
        )
        return (
            f"<article><h1>{title}</h1><div>{intro}</div><div><p>{'<p>'.join(body)}</div><div>{closing}</div>"
            f"<aside>{prose(seed, 9)}</aside><div><h3>Readers say</h3>{comments}</div></article>"
        )

    articles = []
    for seed in range(12):
        lines = [
            prose(seed * 20 + i, num_words)
            for i, num_words in enumerate([5, 8, 90, 90, 90, 6])
        ]
        articles.append(
            (
                f"https://boxed.example.org/{seed}",
                render_article(seed, lines[0], lines[1:]),
                "\n".join(lines),
            )
        )
    assert_articles_extracted(spark, articles)


def test_classes_must_be_ordered_and_nested():
    classes = {1: 10, 2: 10, 3: 10, 4: 20, 5: 20, 6: 30, 7: 30, 8: 40, 9: 40}
    tokens = [1, 4, 5, 4, 5, 6, 2, 7, 8, 9, 9, 8, 3]
    orders = find_class_orders(classes, tokens)
    assert orders == {10: [1, 2, 3], 20: [4, 5], 30: [6, 7]}
    assert find_nested_classes(orders, classes, tokens) == {10, 20}
