"""Parse possibly malformed HTML into text blocks, each with its tag path from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import pairwise

from hearthwatt.llm.html_furniture import furniture_signs

# Block-level elements, which break the text flow. All other tags are treated as inline markup.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table td th tr ul".split()
)
# Layout containers, which usually hold other blocks.
BOX_TAGS = frozenset("article body div main section".split())
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor included in the page text.
RAW_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Elements whose content is not displayed as body text.
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Common CSS classes for visually hidden text.
HIDDEN_CLASSES = frozenset("screen-reader-text sr-only visually-hidden".split())
# Start tag -> the open elements it implicitly closes, just as any block closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("p", *HEADINGS), HEADINGS),
}
# Sentence-ending punctuation in Latin, Arabic, Indic and East Asian scripts.
SENTENCE_ENDS = tuple(".!?؟।。！？")
# A longer title element is assumed to be missing its end tag and is ignored.
MAX_TITLE_LENGTH = 1000

# Every alternative also matches at the end of input, so malformed markup is scanned only once.
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_RAW_END = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects very long integer strings, and eight digits already exceed any code point.
_LONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class TagPath:
    """A path from the root, shared by elements with the same tag and ``names`` at every level.

    ``elements`` counts those elements, and ``leads`` holds the first block of each non-empty one.
    """

    tag: str
    names: str
    parent: "TagPath | None"
    number: int
    children: dict[tuple, "TagPath"] = field(default_factory=dict)
    elements: int = 0
    leads: list["Block"] = field(default_factory=list)


@dataclass(slots=True, eq=False)
class Block:
    """A block of whitespace-normalised text, with ``linked`` counting the characters inside links.

    ``dated`` is true if the block contains a ``<time>`` element.
    """

    path: TagPath
    number: int
    text: str
    linked: int
    dated: bool

    @property
    def is_sentence(self) -> bool:
        """Whether this block is prose rather than a heading, label or byline."""
        return self.path.tag not in HEADINGS and self.text.endswith(SENTENCE_ENDS)


@dataclass(slots=True)
class Page:
    """A parsed page: its ``title``, tag paths (parents first) and blocks in document order."""

    title: str
    paths: list[TagPath]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse an HTML page in time linear in its length."""
    parser, pos, title = _PageParser(), 0, ""
    while markup := _MARKUP.search(html, pos):
        parser.add_text(html[pos : markup.start()])
        closing_slash, tag, attributes = markup.groups()
        tag, pos = tag and tag.lower(), markup.end()
        if closing_slash:
            parser.end(tag)
        elif tag in RAW_TAGS and not attributes.endswith("/"):
            pos = _RAW_END[tag].search(html, pos).start()
            if tag == "title" and not title and pos - markup.end() <= MAX_TITLE_LENGTH:
                title = " ".join(_decode_entities(html[markup.end() : pos]).split())
        elif tag:
            parser.start(tag, attributes)
    parser.add_text(html[pos:])
    parser.end_block()
    return Page(title, parser.paths, parser.blocks)


def _decode_entities(text: str) -> str:
    return unescape(_LONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


@lru_cache(maxsize=1024)
def _parse_attributes(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's class, id and role without numeric suffixes, and whether it is hidden.

    Heading ids are ignored because they repeat the heading text rather than describe its purpose.
    The tag of a custom element, such as "cookie-banner", is included in its names.
    """
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    name_attributes = ("class", "role") if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(values[name] for name in name_attributes if name in values)
    names = f"{tag} {names}" if "-" in tag else names
    hidden = "hidden" in values or bool(
        _INVISIBLE.search(values.get("style", "").lower())
    )
    hidden |= not HIDDEN_CLASSES.isdisjoint(names.split())
    return re.sub(r"(?<=[-_])\d+", "", names), hidden


class _PageParser:
    """Parser state: the stack of open elements and the text buffered for the current block."""

    def __init__(self) -> None:
        self.paths = [TagPath("body", "", None, 0, elements=1)]
        self.blocks: list[Block] = []
        # Stack of open elements as (tag, path of the enclosed text, whether that text is hidden).
        self._open = [("", self.paths[0], False)]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._linked = 0
        self._link_depth = 0
        self._dated = False
        # Number of open elements, starting from the outermost, that already have a first block.
        self._led = 1

    def add_text(self, text: str) -> None:
        if text and not self._open[-1][2] and (self._texts or not text.isspace()):
            text = _decode_entities(text)
            self._texts.append(text)
            self._linked += len(text.strip()) if self._link_depth else 0

    def end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self._add_block(text)
            self._texts, self._linked, self._dated = [], 0, False

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else 0
            return
        names, hidden = _parse_attributes(tag, attributes)
        self._dated |= tag == "time"
        hidden |= tag in NON_CONTENT_TAGS
        if tag in BLOCK_TAGS:
            self.end_block()
            if self._open_tags["p"]:
                self.end("p")
            while self._open[-1][0] in IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._open[-1][0])
            self._push(tag, self._path_below(tag, names), hidden)
        elif attributes.endswith("/"):
            return
        elif self._is_between_blocks() and furniture_signs(tag, names):
            self._push(tag, self._path_below("div", names), hidden)
        elif hidden or self._open_tags[tag]:
            self._push(tag, self._open[-1][1], hidden)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open_tags[tag]:
            closed_tag = None
            while closed_tag != tag:
                if self._open[-1][1] is not self._open[-2][1]:
                    self.end_block()
                closed_tag = self._open.pop()[0]
                self._open_tags[closed_tag] -= 1
            self._led = min(self._led, len(self._open))
        if tag == "a" or len(self._open) < self._link_depth:
            self._link_depth = 0

    def _add_block(self, text: str) -> None:
        link_chars = min(self._linked, len(text))
        block = Block(
            self._open[-1][1], len(self.blocks), text, link_chars, self._dated
        )
        self.blocks.append(block)
        for (_, parent_path, _), (_, path, _) in pairwise(self._open[self._led - 1 :]):
            if path is not parent_path:
                path.leads.append(block)
        self._led = len(self._open)

    def _is_between_blocks(self) -> bool:
        """Return whether an inline element here would be a standalone container, outside prose."""
        return (
            not (self._texts or self._open_tags["pre"])
            and self._open[-1][1].tag in BOX_TAGS
        )

    def _push(self, tag: str, path: TagPath, hidden: bool) -> None:
        self._open.append((tag, path, hidden or self._open[-1][2]))
        self._open_tags[tag] += 1

    def _path_below(self, tag: str, names: str) -> TagPath:
        parent = self._open[-1][1]
        # Articles, unnamed layout containers and unnamed lists are distinguished by position.
        is_positional = tag == "article" or (
            tag in ("div", "ol", "section", "td", "ul") and not names
        )
        position = len(parent.children) if is_positional else None
        path = parent.children.get((tag, names, position))
        if path is None:
            path = parent.children[tag, names, position] = TagPath(
                tag, names, parent, len(self.paths)
            )
            self.paths.append(path)
        path.elements += 1
        return path
