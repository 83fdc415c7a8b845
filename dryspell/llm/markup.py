"""Lenient HTML parser that extracts block elements and text blocks, even from malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import accumulate

from xxhash import xxh64_intdigest

# Matches comments, declarations, raw text elements and tags.
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?|(script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# HTML tags grouped by their role in a page.
HEADING_TAGS = frozenset(f"h{level}" for level in range(1, 7))
_SECTION_TAGS = frozenset("article main section".split())
CONTAINER_TAGS = _SECTION_TAGS | {"div", "td"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    frozenset(
        "address blockquote caption center dd details dl dt fieldset figcaption".split()
    )
    | frozenset(
        "figure hgroup hr li ol p pre summary table tbody tfoot th thead tr ul".split()
    )
    | HEADING_TAGS
    | CONTAINER_TAGS
    | _BOILERPLATE_TAGS
)
_SKIPPED_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes. Other block tags close only <p>.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(("dd", "dt"), {"p", "dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, {"p", *HEADING_TAGS}),
}

# Words in a class, id or ARIA role that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
    """.split())
# Names with these words describe a state or topic (has-sidebar, tag-cookies), not boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())

# Headings that start a comments section.
_COMMENTS_HEADING = re.compile(
    r"(?i)(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|leave a reply"
)


@dataclass(eq=False)
class Element:
    """A block-level element containing the page's text blocks in the range ``[first, end)``.

    ``style`` is the tag plus its class and id with their digits removed. ``node`` is a hash of the
    styles on the path from the root, and is the same across pages built from the same template.
    """

    tag: str
    style: str
    node: int
    parent: "Element | None" = None
    article: "Element | None" = None
    is_furniture: bool = False
    first: int = 0
    end: int = 0
    layout: list[str] = field(default_factory=list)


@dataclass(eq=False)
class Block:
    """Text between two block tags, with an approximate count of its non-link characters."""

    element: Element
    text: str
    unlinked: int


class Page:
    """A parsed page, with ``elements`` in pre-order and ``blocks`` in reading order.

    Scripts, styles and controls are skipped. Hidden elements and boilerplate such as menus, footers
    and ads are flagged with ``is_furniture`` if they are block-level, or skipped if inline.
    """

    def __init__(self, source: str) -> None:
        self.elements = [Element("body", "body", 0)]
        self.blocks = []
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._seen = Counter()
        self._texts = []
        self._linked = 0
        self._in_link = False
        self._after_break = False
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._skipped_blocks = Counter()
        first_text, *parts = _TOKEN.split(source.removeprefix("\ufeff"))
        self._add_text(first_text)
        for slash, tag, attributes, text in zip(
            parts[1::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if tag:
                self._add_tag(tag.lower(), bool(slash), attributes)
            if text and not self._skipped_depth:
                self._add_text(text)
        self._end_block()
        while self._open:
            self._close()
        self._settle_furniture()

    def _add_text(self, text: str) -> None:
        # Oversized numeric references are invalid and can exceed Python's int conversion limit.
        text = (
            html.unescape(re.sub(r"&#\d{99,};?", "\ufffd", text))
            if "&" in text
            else text
        )
        self._texts.append(text)
        if visible_length := len(text.strip()):
            self._linked += visible_length * self._in_link
            self._after_break = False

    def _add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if self._skipped_depth and self._skip(tag, is_end_tag) or tag in _IGNORED_TAGS:
            return
        if tag == "br":
            self._break_line()
            return
        names, is_boilerplate = (
            _parse_attributes(tag, attributes) if attributes else ("", False)
        )
        # Inside <pre>, classes such as "comment" are syntax highlighting, not boilerplate.
        is_inline_boilerplate = (
            is_boilerplate and tag not in _BLOCK_TAGS and not self._open_tags["pre"]
        )
        if not is_end_tag and (tag in _SKIPPED_CONTENT_TAGS or is_inline_boilerplate):
            self._skipped_tag, self._skipped_depth = tag, int(
                not attributes.endswith("/")
            )
            self._skipped_blocks = Counter()
        elif tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            if is_end_tag:
                self._in_link = False
                while self._open_tags[tag] and self._close() != tag:
                    pass
            elif tag != "hr":
                self._start(tag, names, is_boilerplate)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self._end_block()
        self._texts.append(" ")
        self._after_break = True

    def _skip(self, tag: str, is_end_tag: bool) -> bool:
        """Consume a tag inside a skipped element, or return False if it closes an ancestor."""
        depth_delta = -1 if is_end_tag else 1
        if tag == self._skipped_tag:
            self._skipped_depth += depth_delta
        elif is_end_tag and self._open_tags[tag] and self._skipped_blocks[tag] <= 0:
            self._skipped_depth = 0
            return False
        else:
            self._skipped_blocks[tag] += depth_delta
        return True

    def _start(self, tag: str, names: str, is_boilerplate: bool) -> None:
        while self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self._close()
        parent = self._open[-1]
        style = f"{tag} {names}".rstrip()
        parent.layout.append(style)
        # Containers with no class or id are keyed by position. Sibling <p> or <li> share a node.
        self._seen[parent, style] += style in CONTAINER_TAGS
        node = (
            xxh64_intdigest(
                f"{style} {self._seen[parent, style]}".encode(), parent.node
            )
            >> 1
        )
        if tag == "header":
            # Only the page header is boilerplate. An article's header contains its title.
            is_boilerplate |= not any(self._open_tags[name] for name in _SECTION_TAGS)
        else:
            # Treat a nested <article> as a comment on the outer article.
            is_boilerplate |= (
                tag in _BOILERPLATE_TAGS or tag == "article" and bool(parent.article)
            )
        element = Element(
            tag, style, node, parent, parent.article, is_boilerplate, len(self.blocks)
        )
        if tag == "article" and not parent.article:
            element.article = element
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self) -> str:
        element = self._open.pop()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            self.blocks.append(
                Block(self._open[-1], text, max(len(text) - self._linked, 0))
            )
        self._texts, self._linked = [], 0

    def _settle_furniture(self) -> None:
        """Finalise boilerplate flags.

        Flag comment sections by heading, unflag main-content wrappers and propagate to descendants.
        """
        for index, block in enumerate(self.blocks):
            if (
                block.element.tag in HEADING_TAGS
                and 0 < index == block.element.parent.first
            ):
                block.element.parent.is_furniture |= bool(
                    _COMMENTS_HEADING.fullmatch(block.text)
                )
        prefix_sums = list(
            accumulate((block.unlinked for block in self.blocks), initial=0)
        )
        wrappers = set()
        for element in reversed(self.elements[1:]):
            if element.tag in ("h1", "main") or element in wrappers:
                wrappers.add(element.parent)
                if (
                    2 * (prefix_sums[element.end] - prefix_sums[element.first])
                    > prefix_sums[-1]
                ):
                    element.is_furniture &= (
                        element.tag in _BOILERPLATE_TAGS and element.tag != "form"
                    )
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture


def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class and id names, and whether it is hidden or marked as boilerplate."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    if values.keys() == {"href"}:
        return "", False
    if tag in HEADING_TAGS:
        # Ignore heading ids, which are usually generated from the heading text.
        values.pop("id", None)
    names = re.sub(
        r"\d+", "", f"{values.get('class', '')} {values.get('id', '')}"
    ).split()
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(values.get("style", "")))
    )
    split_names = (re.split("[-_]", name) for name in [*names, values.get("role", "")])
    is_boilerplate = any(
        _MODIFIER_WORDS.isdisjoint(words) and not _BOILERPLATE_WORDS.isdisjoint(words)
        for words in split_names
    )
    return " ".join(names), is_hidden or is_boilerplate
