"""Parse possibly malformed HTML into text blocks within a tree of block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Tag names, grouped by how they affect text extraction.
CONTAINER_TAGS = frozenset(
    "html body main article section div center td header footer nav aside form dialog".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = "p pre blockquote address ul ol li dl dt dd menu table caption tr th figure figcaption details summary"
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(f"{_PARAGRAPH_TAGS} fieldset hgroup".split())
)
_NON_CONTENT_TAGS = frozenset(
    "script style title textarea noscript iframe template svg select button object canvas".split()
)
_RAW_TEXT_TAGS = frozenset("script style textarea".split())
_BOILERPLATE_TAGS = frozenset("header footer nav aside menu dialog".split())
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad adbox ads advert adverts advertisement advertising aside banner breadcrumb breadcrumbs byline comment
    commentlist comments consent cookie cookies copyright disclaimer discussion foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply
    share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar topnav widget""".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_SERIAL_NUMBER = re.compile(r"(?<=[-_])[0-9]{3,}(?![A-Za-z0-9])|(?<=post-)[0-9]+")
# Letters after a digit are part of a generated identifier and do not count as a word.
_WORD = re.compile(r"[0-9][A-Za-z0-9]*|([A-Z]?[a-z]+|[A-Z]+)(?![a-z]|[0-9]+[A-Za-z])")
_LONG_NUMBER = re.compile(r"&#(?:0{20,}+(?=[0-9])|([0-9]{20,}+))")


def hash_path_token(name: str, parent_hash: int = 0) -> int:
    """Hash a tag or text together with its DOM path, using the parent's hash as the seed."""
    return (
        xxhash.xxh3_64_intdigest(name.encode(errors="replace"), seed=parent_hash) >> 1
    )


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning its page's blocks from `first` (inclusive) to `end` (exclusive).

    Siblings of the same `kind` also share a `token`, except for unnamed layout elements, which are distinguished
    by position. `furniture` marks confirmed boilerplate and is inherited, while `suspect` marks possible
    boilerplate based on the element's name.
    """

    tag: str
    name: str
    parent: "Element | None"
    kind: int
    token: int
    first: int
    end: int = 0
    furniture: bool = False
    suspect: bool = False
    container: "Element" = field(init=False)

    def __post_init__(self):
        self.container = (
            self.parent.container
            if self.parent and self.tag not in CONTAINER_TAGS
            else self
        )

    def holds(self, block_index: int) -> bool:
        return self.first <= block_index < self.end


class Block(NamedTuple):
    """Text between two block boundaries. `prose` is the number of characters outside links."""

    element: Element
    text: str
    prose: int
    token: int


class Page:
    """A page's `elements` and `blocks`. `outline` lists both in document order, each element at its start and end."""

    def __init__(self, source: str):
        self.root = Element("html", "< html", None, 0, 0, 0)
        self.elements, self.blocks, self.outline = [self.root], [], [self.root]
        self._open = self.root
        self._open_tags = Counter()
        self._siblings = Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._hidden = []
        self._scan(source)
        while self._open:
            self._close()
        self._mark_furniture()

    def _scan(self, source: str) -> None:
        pos, unclosed_tags = 0, set()
        while match := _MARKUP.search(source, pos):
            if match.start() > pos:
                self._text(source[pos : match.start()])
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end_tag(tag)
            elif tag not in _NON_CONTENT_TAGS:
                self._start_tag(tag, match[3] or "")
            elif tag not in unclosed_tags and not match[3].endswith("/"):
                if end_match := re.compile(rf"</{tag}\b[^>]*+>?", re.I).search(
                    source, pos
                ):
                    pos = end_match.end()
                elif tag in _RAW_TEXT_TAGS:
                    return
                else:
                    unclosed_tags.add(tag)
        self._text(source[pos:])

    def _text(self, source: str) -> None:
        if not self._hidden:
            self._pieces.append(_decode_entities(source) if "&" in source else source)
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _start_tag(self, tag: str, source: str) -> None:
        if tag in _BLOCK_TAGS and tag != "html":
            tags_to_close = _IMPLIED_END_TAGS.get(tag, "").split()
            while (
                self._open.tag == "p"
                or self._open.tag in HEADING_TAGS
                or self._open.tag in tags_to_close
            ):
                self._close()
            self._begin(tag, _parse_attributes(source))
        elif tag in ("br", "hr"):
            self._flush()
        elif tag in self._hidden[:1] or (
            tag in ("span", "a") and _has_hidden_attributes(source)
        ):
            self._hidden.append(tag)
        elif tag == "a":
            self._in_link = "href" in source.lower()

    def _end_tag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open.tag in HEADING_TAGS:
            self._close()
        elif self._open_tags[tag]:
            while self._close() != tag:
                continue
        elif tag in self._hidden[-1:]:
            self._hidden.pop()
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self._flush()

    def _begin(self, tag: str, attributes: dict[str, str]) -> None:
        self._flush()
        names = (
            _STATE_CLASS.sub(
                "", f"{attributes.get('id', '')} {attributes.get('class', '')}"
            )
            if attributes
            else ""
        )
        words = [word.lower() for word in _WORD.findall(names)]
        role = attributes.get("role")
        # Exclude page-specific values from the path: serial numbers, and the id and classes of <body>.
        stable_names = (
            _SERIAL_NUMBER.sub("", names).split() if names and tag != "body" else []
        )
        name = " ".join(["<", tag, *stable_names])
        token = kind = hash_path_token(name, self._open.token)
        if tag in ("div", "table", "tr", "td") and not stable_names:
            self._siblings[self._open, kind] += 1
            token = hash_path_token(f"<{self._siblings[self._open, kind]}", kind)
        element = Element(tag, name, self._open, kind, token, len(self.blocks))
        element.furniture = (
            tag in _BOILERPLATE_TAGS
            or role in _BOILERPLATE_ROLES
            or _is_hidden(attributes)
        )
        element.suspect = tag == "form" or (
            tag not in HEADING_TAGS and not _BOILERPLATE_WORDS.isdisjoint(words)
        )
        self._open = element
        self._open_tags[tag] += 1
        self.elements.append(element)
        self.outline.append(element)

    def _close(self) -> str:
        self._flush()
        element, self._open = self._open, self._open.parent
        element.end, self._in_link, self._hidden = len(self.blocks), False, []
        self._open_tags[element.tag] -= 1
        self.outline.append(element)
        return element.tag

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                prose_chars = max(len(text) - self._link_chars, 0)
                self.blocks.append(
                    Block(
                        self._open,
                        text,
                        prose_chars,
                        hash_path_token(text, self._open.token),
                    )
                )
                self.outline.append(self.blocks[-1])
            self._pieces, self._link_chars = [], 0

    def _mark_furniture(self) -> None:
        """Mark suspected boilerplate unless it wraps the page's content: `<main>`, or a headline and most prose."""
        cumulative_prose = [0]
        for block in self.blocks:
            cumulative_prose.append(cumulative_prose[-1] + block.prose)
        ancestors_by_tag = {"main": set(), "h1": set()}
        for element in self.elements:
            ancestors = ancestors_by_tag.get(element.tag)
            while ancestors is not None and element and element not in ancestors:
                ancestors.add(element)
                element = element.parent
        for element in self.elements[1:]:
            is_main_content = (
                element.tag == "article"
                or 2 * (cumulative_prose[element.end] - cumulative_prose[element.first])
                >= cumulative_prose[-1]
            )
            is_wrapper = (
                element.tag == "body"
                or element in ancestors_by_tag["main"]
                or (is_main_content and element in ancestors_by_tag["h1"])
            )
            element.furniture |= element.parent.furniture or (
                element.suspect and not is_wrapper
            )


def _parse_attributes(source: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(source)}
        if source
        else {}
    )


def _has_hidden_attributes(source: str) -> bool:
    """Apply `_is_hidden` to raw attributes, using a substring check to skip parsing for most inline tags."""
    return ("hidden" in source or "none" in source) and _is_hidden(
        _parse_attributes(source)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDING_STYLE.search(attributes["style"]))


def _decode_entities(source: str) -> str:
    """Decode character references, first shortening numbers too long to convert into an equivalent form."""
    return html.unescape(
        _LONG_NUMBER.sub(lambda match: f"&#0{(match[1] or '').lstrip('0')[:9]}", source)
    )
