"""Parse HTML, including malformed markup, into text blocks with their tag paths. Runs in time linear in page size."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import Enum, auto
from itertools import takewhile
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inline elements don't end a block, void elements have no content, and raw text content isn't rendered as page text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i ins kbd label mark nobr picture q rp rt ruby"
    " s samp select small span strike strong sub sup svg time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS)

# Tags, ARIA roles and keywords in names (class, id, etc.) that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog dialog form menubar search toolbar".split()
)
_BOILERPLATE_WORDS = frozenset(
    "advert adverts advertisement breadcrumb breadcrumbs contentinfo footer masthead navbar sidebar".split()
)
_COMMENT_WORDS = frozenset("comment comments replies".split())
# These are common words, so they indicate boilerplate only as the first or last word of a name.
_BOILERPLATE_END_WORDS = frozenset(
    "ad ads banner complementary consent cookie cookies menu modal nav navigation newsletter notice pagination"
    " popup promo related reply share sharing social sponsor sponsored subscribe".split()
)
# Words after a modifier ("tag-cookies") or before a state word ("comments-open") describe a topic or state, not the element type.
_MODIFIER_WORDS = frozenset("category has is no tag with without".split())
_STATE_WORDS = frozenset("allowed closed disabled enabled open".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*+:\s*+none|visibility\s*+:\s*+hidden", re.I
)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?)""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)


class BoilerplateKind(Enum):
    """The kind of non-article content an element holds, according to its markup."""

    FURNITURE = auto()
    COMMENTS = auto()


@dataclass(eq=False)
class TagPath:
    """A path from the root, shared by all block elements with the same sequence of tags and names."""

    parent: "TagPath | None" = field(default=None, repr=False)
    tag: str = "body"
    names: str = ""
    mark: BoilerplateKind | None = None
    in_article: bool = False


class TextBlock(NamedTuple):
    """A block's ``text`` with whitespace collapsed. ``unlinked`` is the same text excluding link text."""

    path: TagPath
    text: str
    unlinked: str


class _Element(NamedTuple):
    tag: str
    path: TagPath
    linked: bool = False
    muted: bool = False


class ParsedPage:
    """A parsed HTML page, with ``blocks`` in document order and ``paths`` ordered parents first."""

    def __init__(self, source: str):
        self.paths, self.blocks = [TagPath()], []
        self._known: dict[tuple, TagPath] = {}
        self._open = [_Element("body", self.paths[0])]
        self._open_tags = Counter()
        self._pieces: list[tuple[str, bool]] = []
        self._article_has_begun = False
        position = 0
        while match := _MARKUP_PATTERN.search(source, position):
            self._add_text(source[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if (
                tag in _VOID_TAGS
                or match[3] == "/"
                or match[3].endswith(('"/', "'/", " /"))
            ):
                self._add_text(" " if tag in ("br", "hr", "p", "div") else "")
            elif match[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_TAGS:
                position = (
                    re.compile(rf"</{tag}\b|\Z", re.I).search(source, position).start()
                )
            else:
                self._start(tag, match[3])
        self._add_text(source[position:])
        self._end_block()

    def _add_text(self, source: str) -> None:
        if source and not self._open[-1].muted:
            # Truncate numeric character references: int() rejects thousands of digits, and eight is already out of Unicode range.
            sanitized = (
                re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", source)
                if "&#" in source
                else source
            )
            self._pieces.append((html.unescape(sanitized), self._open[-1].linked))

    def _start(self, tag: str, source: str) -> None:
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(source)
        }
        if tag in HEADING_TAGS:
            # Ignore heading ids, which are link anchors that repeat the heading text.
            attributes.pop("id", None)
        names = re.sub(
            r"\d+", "", " ".join(filter(None, map(attributes.get, _NAMING_ATTRIBUTES)))
        )
        if tag in _INLINE_TAGS or self._open[-1].muted:
            parent = self._open[-1]
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            skip_text = (
                parent.muted
                or not in_code
                and _classify_element(tag, names, attributes, True) is not None
            )
            element = _Element(
                tag, parent.path, parent.linked or "href" in attributes, skip_text
            )
        else:
            self._end_block()
            while (
                unclosed_tag := self._open[-1].path.tag
            ) == "p" or unclosed_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(unclosed_tag)
            parent = self._open[-1]
            kind = (
                BoilerplateKind.COMMENTS
                if self._is_response(tag)
                else _classify_element(tag, names, attributes, parent.path.in_article)
            )
            key = (parent.path, tag, names, kind)
            if key not in self._known:
                in_article = (
                    parent.path.in_article
                    or tag in ("article", "main")
                    or attributes.get("role") == "main"
                )
                self._known[key] = TagPath(*key, in_article)
                self.paths.append(self._known[key])
            element = _Element(tag, self._known[key], parent.linked)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _is_response(self, tag: str) -> bool:
        """Return whether the tag starts a user comment: by HTML convention, a nested article after the outer one's text."""
        return tag == "article" and self._open_tags[tag] > 0 and self._article_has_begun

    def _close(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        if target_depth < 0:
            self._add_text(" " if tag == "p" else "")
        while self._open_tags[tag] > target_depth >= 0:
            if self._open[-1].path is not self._open[-2].path:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
        self._article_has_begun &= self._open_tags["article"] > 0

    def _end_block(self) -> None:
        if text := " ".join("".join(fragment for fragment, _ in self._pieces).split()):
            non_link_text = text
            if any(is_link for _, is_link in self._pieces):
                non_link_text = " ".join(
                    "".join(
                        fragment for fragment, is_link in self._pieces if not is_link
                    ).split()
                )
            path = self._open[-1].path
            self.blocks.append(TextBlock(path, text, non_link_text))
            self._article_has_begun |= (
                path.tag == "p"
                and self._open_tags["article"] > self._open_tags["header"]
            )
        self._pieces.clear()


def _classify_element(
    tag: str, names: str, attributes: dict[str, str], in_article: bool
) -> BoilerplateKind | None:
    """Return the element's boilerplate kind, or None for content. Headers inside an article count as content."""
    words, end_words = set(), {tag} & {"header"}
    for name_words in filter(None, map(_extract_identifying_words, names.split())):
        words.update(name_words)
        end_words.update((name_words[0], name_words[-1]))
    if words & _COMMENT_WORDS:
        return BoilerplateKind.COMMENTS
    matches_tag_or_role = (
        tag in _BOILERPLATE_TAGS or attributes.get("role") in _BOILERPLATE_ROLES
    )
    matches_name = (
        words & _BOILERPLATE_WORDS
        or end_words & _BOILERPLATE_END_WORDS
        or "header" in end_words
        and not in_article
    )
    return (
        BoilerplateKind.FURNITURE
        if matches_tag_or_role or matches_name or _is_hidden(attributes)
        else None
    )


def _extract_identifying_words(name: str) -> list[str]:
    """Split a name into lowercase words, dropping those that describe a topic or state."""
    words = [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    if words and words[-1] in _STATE_WORDS:
        return []
    return list(takewhile(lambda word: word not in _MODIFIER_WORDS, words))


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
