"""Parse a web page into a sequence of leaf text blocks and extract features for block classification."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tag categories: inline elements, elements whose content is ignored, and void elements.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with optional end tags, mapped to the start tags that close them. Any block-level tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "head": {"body"},
}
_ROOT_TAGS = ("root", "html", "body")
_SEMANTIC_ANCESTOR_TAGS = frozenset(
    "article aside blockquote dialog figure footer form header main nav ol section table ul".split()
)

# Keywords that commonly identify page regions in tags, classes, IDs and roles.
_REGION_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar",
    "header": "header masthead banner",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side rail widget widgets complementary related recommended popular trending",
    "notice": "notice cookie cookies consent gdpr alert popup modal dialog overlay disclaimer paywall",
    "advert": "ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "tools": "share sharing social tags byline",
    "content": "article main content post entry story text prose",
}
_REGION_BY_KEYWORD = {
    word: region for region, words in _REGION_KEYWORDS.items() for word in words.split()
}
# Phrases typical of notices, forms and comment sections.
_BOILERPLATE_PATTERN = re.compile(
    r"©|\b(?:cookies?|privacy|rights reserved|subscribe|newsletter|sign (?:in|up)|log ?in|advertisement|sponsored"
    r"|comments?|reply|says:|wrote:|share|related|read more|posted by)",
    re.IGNORECASE,
)
# Keep names such as "has-sidebar" as one token: they describe the surrounding layout, not the element itself.
_NAME_WORD = re.compile(r"(?:has|with|no)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#([0-9]{9,})")
_BOILERPLATE_MAX_CHARS = 300


class Element:
    """A DOM node with totals over its descendant blocks. ``names`` holds its tag, class, ID and role."""

    def __init__(
        self, tag: str, parent: Element | None, names: str = "", hidden: bool = False
    ):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.unseen = hidden or bool(parent and parent.unseen)
        self.container = parent.container if tag in _INLINE_TAGS else self
        self.chars = self.link_chars = self.headlines = 0

    def parts(self) -> frozenset[str]:
        """Return the page regions indicated by the element's tag, class, ID and role."""
        words = (
            ()
            if self.tag in _ROOT_TAGS or self.container is not self
            else _NAME_WORD.findall(self.names)
        )
        return frozenset(
            filter(None, (_REGION_BY_KEYWORD.get(word.lower()) for word in words))
        )


class Block(NamedTuple):
    """Text between block-level tags, with whitespace collapsed, and its nearest enclosing block-level element."""

    text: str
    link_chars: int
    element: Element


class Page(HTMLParser):
    """A page parsed into ``blocks`` in document order. Tolerates unclosed or unmatched tags and any nesting depth."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[Block] = []
        self._elements = [Element("root", None)]
        self._current = self._elements[0]
        self._open = Counter()
        self._text_run = []
        self._link_chars = 0
        self._title = ""
        # HTMLParser fails on unknown marked sections (comments in HTML) and on very long numeric character references.
        self.feed(
            _LONG_CHAR_REFERENCE.sub(
                lambda match: f"&#0{match[1].lstrip('0')[:8]}",
                html.replace("<![", "<!-["),
            )
        )
        self.close()
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.headlines += element.headlines

    def handle_starttag(self, tag: str, attrs: list) -> None:
        attributes = dict(attrs)
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        )
        if tag == "a":
            self.handle_endtag(tag)
        elif tag not in _INLINE_TAGS and not hidden and not self._current.unseen:
            self._end_block()
        if (
            tag not in _INLINE_TAGS
            and tag not in _VOID_TAGS
            and tag not in _NON_CONTENT_TAGS
        ):
            while (
                open_tag := self._current.container.tag
            ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
                self.handle_endtag(open_tag)
        if tag not in _VOID_TAGS:
            names = " ".join(
                filter(None, (tag, *map(attributes.get, ("class", "id", "role"))))
            )
            self._current = Element(tag, self._current, names, hidden)
            self._elements.append(self._current)
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if (
            tag in _INLINE_TAGS
            and self._open[tag]
            and self._current.container is self._current
        ):
            return
        while self._open[tag]:
            closed = self._current
            if closed.container is closed and not closed.unseen:
                self._end_block()
            self._current = closed.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if self._current.tag == "title":
            self._title = self._title or " ".join(data.split())
        elif not self._current.unseen:
            self._text_run.append(data)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def marked_as_main(self) -> list[bool]:
        """Return, for each block, whether the markup places it in the main content and outside boilerplate regions."""
        contexts = self._contexts()
        main_tag = (
            "article"
            if any("article" in contexts[block.element].tags for block in self.blocks)
            else "main"
        )
        return [
            main_tag in contexts[b.element].tags and not contexts[b.element].furniture
            for b in self.blocks
        ]

    def features(self) -> list[list[str]]:
        """Return each block's feature names, derived from its ancestors, its position in the page and its text."""
        contexts = self._contexts()
        positions = self._places(contexts)
        side = "before"
        block_features = []
        for block in self.blocks:
            context, position, group = (
                contexts[block.element],
                positions[block.element],
                _find_group_ancestor(block, contexts),
            )
            side = "after" if position == "core" else side
            if position == "twin" and positions.get(group.parent) == "twin":
                position = "near"
            zone = (
                "furniture"
                if context.furniture
                else position if position in ("core", "outside") else "open"
            )
            base_features = [
                f"tag={block.element.tag}",
                *_extract_text_features(block, self._title),
                f"group_links={_link_density_bucket(group)}",
            ]
            block_features.append(
                [
                    *(f"{zone}:{feature}" for feature in base_features),
                    *(f"in={ancestor}" for ancestor in sorted(context.tags)),
                    *(f"part={region}" for region in sorted(context.furniture)),
                    f"{zone}:place={position}-{side}",
                    f"{zone}:content={context.content}",
                    f"{zone}:share_of_page={round(3 * len(block.text) / self._elements[0].chars)}",
                ]
            )
        return block_features

    def _end_block(self) -> None:
        if text := " ".join("".join(self._text_run).split()):
            block = Block(
                text, min(self._link_chars, len(text)), self._current.container
            )
            self.blocks.append(block)
            block.element.chars += len(text)
            block.element.link_chars += block.link_chars
            block.element.headlines += block.element.tag == "h1"
        self._text_run, self._link_chars = [], 0

    def _contexts(self) -> dict[Element, _AncestorContext]:
        root = self._elements[0]
        contexts = {root: _AncestorContext(frozenset(), frozenset(), False, root)}
        for element in self._elements[1:]:
            tags, boilerplate_regions, in_content, outer = contexts[element.parent]
            regions = element.parts()
            if element.tag == "h1" and in_content:
                boilerplate_regions -= {"header"}
            # An element that wraps the whole article is not boilerplate, regardless of its name.
            elif not (
                (element.headlines or element.tag == "form")
                and 2 * element.chars > root.chars
            ):
                boilerplate_regions |= regions - {"content"}
            if element.tag in _SEMANTIC_ANCESTOR_TAGS:
                tags |= {element.tag}
            outer = (
                element.parent.container
                if element.parent.chars > element.chars
                else outer
            )
            contexts[element] = _AncestorContext(
                tags, boilerplate_regions, in_content or "content" in regions, outer
            )
        return contexts

    def _places(self, contexts: dict[Element, _AncestorContext]) -> dict[Element, str]:
        """Label each element's position relative to the main content element.

        The labels are ``core`` (inside it), ``outside`` (outside it, when it is an ``<article>``), ``twin`` (inside a
        sibling with the same ``names``), ``near`` and ``far``.
        """
        main_element, positions = self._core(contexts), {}
        for element in self._elements:
            if element is main_element:
                positions[element] = "core"
            elif main_element.tag == "article":
                positions[element] = positions.get(element.parent, "outside")
            elif (
                element.parent is main_element.parent
                and element.names == main_element.names
            ):
                positions[element] = "twin"
            elif element is main_element.parent and element.tag not in _ROOT_TAGS:
                positions[element] = "near"
            else:
                positions[element] = positions.get(element.parent, "far")
        return positions

    def _core(self, contexts: dict[Element, _AncestorContext]) -> Element:
        """Find the main content element.

        Candidates are scored by the non-link text in their closest descendants, with a boost for the headline or a
        content keyword. Candidates inside an ``<article>`` take priority, and the enclosing article is returned.
        """
        blocks = [
            block for block in self.blocks if not contexts[block.element].furniture
        ]
        scores = Counter()
        headline_groups = {
            _find_group_ancestor(block, contexts)
            for block in blocks
            if block.element.tag == "h1" and not block.link_chars
        }
        for block in blocks:
            group = _find_group_ancestor(block, contexts)
            chars = len(block.text) - block.link_chars
            scores[group] += (
                chars
                * (6 if group in headline_groups and block.element.tag != "h1" else 1)
                + 1
            )
            scores[contexts[group].outer] += chars / 2
            scores[block.element] += chars / 2

        def score_candidate(element: Element) -> tuple:
            return "article" in contexts[element].tags, scores[element] * (
                4 if contexts[element].content else 1
            )

        main_element = max(scores, key=score_candidate, default=self._elements[0])
        while (
            "article" in contexts[main_element].tags and main_element.tag != "article"
        ):
            main_element = main_element.parent
        return main_element


class _AncestorContext(NamedTuple):
    """State inherited from an element's ancestors. ``outer`` is the nearest ancestor that contains additional text."""

    tags: frozenset[str]
    furniture: frozenset[str]
    content: bool
    outer: Element


def _find_group_ancestor(
    block: Block, contexts: dict[Element, _AncestorContext]
) -> Element:
    """Return the smallest element that contains this block and at least one other."""
    return (
        block.element
        if block.element.chars > len(block.text)
        else contexts[block.element].outer
    )


def _extract_text_features(block: Block, title: str) -> list[str]:
    text = block.text
    features = [
        f"length={min(len(text).bit_length(), 10)}",
        f"links={round(3 * block.link_chars / len(text))}",
        f"sentence={text[-1] in '.!?。'}",
    ]
    if len(text) < _BOILERPLATE_MAX_CHARS and _BOILERPLATE_PATTERN.search(text):
        features.append("cue")
    if title and (text.startswith(title) or len(text) > 8 and text in title):
        features.append("title")
    return features


def _link_density_bucket(element: Element) -> int:
    return round(3 * element.link_chars / element.chars)
