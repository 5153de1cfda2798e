"""Classify a page's tag paths by DOM structure: title, article, boilerplate and comment threads."""

from collections import Counter
from dataclasses import dataclass

from hearthwatt.llm.html_blocks import HEADINGS, Block, Page, TagPath
from hearthwatt.llm.html_furniture import is_boilerplate_caption, furniture_signs

# Tags that may also be used to wrap the entire page.
WRAPPER_TAGS = frozenset("article div form main section table td".split())
# Tags that typically wrap a single comment or advert.
ITEM_TAGS = frozenset("article div li section".split())
MAX_BYLINE_LENGTH = 80


@dataclass(slots=True)
class Region:
    """Statistics and flags for a tag path, from its own text, its subtree and its ancestors."""

    own_length: int = 0
    own_linked: int = 0
    length: int = 0
    blocks: int = 0
    last_block: int = -1
    holds_title: bool = False
    holds_main: bool = False
    holds_sentence: bool = False
    in_article: bool = False
    in_titled_article: bool = False
    in_article_or_main: bool = False
    in_thread: bool = False
    is_furniture: bool = False


def find_titles(page: Page) -> list[Block]:
    """Return the candidate headings for the article title, in document order.

    Candidates are the h1 headings and the heading that best matches the page's ``<title>``. If
    there is such a match, any other h1 that contains a link or also appears in ``<title>`` is
    treated as the site name and excluded.
    """
    headings = [block for block in page.blocks if block.path.tag in ("h1", "h2")]
    in_title = {block for block in headings if block.text in page.title}
    matches = [
        b
        for b in headings
        if b in in_title and 3 * (len(b.text) - b.linked) >= len(page.title)
    ]
    best = max(matches, key=lambda block: len(block.text), default=None)

    def is_title(block: Block) -> bool:
        is_site_name = best is not None and (block.linked or block in in_title)
        return block.path.tag == "h1" and not is_site_name

    return [
        b for b in headings if is_title(b) or (best is not None and b.text == best.text)
    ]


def find_regions(page: Page, titles: list[Block]) -> list[Region]:
    """Return a region for each tag path in the page, indexed by path number."""
    regions = _compute_region_stats(page, titles)
    byline_paths = {
        path for path in page.paths if _starts_with_byline(path, regions[path.number])
    }
    post_counts = Counter()
    for path in byline_paths:
        post_counts[path.parent] += len(path.leads)

    for path in page.paths[1:]:
        region = regions[path.number]
        parent = regions[path.parent.number]
        is_article = path.tag == "article"
        region.in_article = parent.in_article or is_article
        region.in_titled_article = parent.in_titled_article or (
            is_article and region.holds_title
        )
        region.in_article_or_main = (
            parent.in_article_or_main or is_article or path.tag == "main"
        )
        # The HTML spec treats a nested article as a response to the enclosing one.
        is_reply = is_article and parent.in_titled_article and not region.holds_title
        is_post = path in byline_paths and post_counts[path.parent] > 1
        region.in_thread = parent.in_thread or is_reply or is_post
        region.is_furniture = parent.is_furniture or _is_boilerplate(path, regions)
    return regions


def _compute_region_stats(page: Page, titles: list[Block]) -> list[Region]:
    regions = [Region(holds_main=path.tag == "main") for path in page.paths]
    for title in titles:
        regions[title.path.number].holds_title = True
    for block in page.blocks:
        region = regions[block.path.number]
        region.own_length += len(block.text)
        region.own_linked += block.linked
        region.length += len(block.text) - block.linked
        region.blocks += 1
        region.last_block = block.number
        region.holds_sentence |= block.is_sentence
    for path in reversed(page.paths[1:]):
        region = regions[path.number]
        parent = regions[path.parent.number]
        parent.length += region.length
        parent.blocks += region.blocks
        parent.last_block = max(parent.last_block, region.last_block)
        parent.holds_title |= region.holds_title
        parent.holds_main |= region.holds_main
        parent.holds_sentence |= region.holds_sentence
    return regions


def _is_boilerplate(path: TagPath, regions: list[Region]) -> bool:
    region = regions[path.number]
    parent = regions[path.parent.number]
    if path.tag in WRAPPER_TAGS and _is_page_wrapper(region, regions[0]):
        return False
    signals = furniture_signs(path.tag, path.names)
    if signals == {"header"}:
        is_title_header = (
            region.holds_title and region.blocks <= 3 and path.parent.parent is not None
        )
        return not (parent.in_article_or_main or is_title_header)
    return bool(signals) or _has_boilerplate_caption(path, region)


def _has_boilerplate_caption(path: TagPath, region: Region) -> bool:
    """Check whether every element on the path starts with a boilerplate caption.

    A caption that is not a heading only counts for short elements.
    """

    def is_caption(first_block: Block) -> bool:
        applies = first_block.path.tag in HEADINGS or region.blocks <= 2 * len(
            path.leads
        )
        return (
            applies
            and path in (first_block.path, first_block.path.parent)
            and is_boilerplate_caption(first_block.text)
        )

    return (
        _is_item(path, region) and path.tag != "li" and all(map(is_caption, path.leads))
    )


def _is_page_wrapper(region: Region, root: Region) -> bool:
    """Check whether a form or a container such as "sidebar-layout" just wraps the main content."""
    if region.holds_main:
        return True
    if root.holds_title:
        return region.holds_title and region.length > 0.5 * root.length
    return region.blocks > 2 and region.length > 0.9 * root.length


def _is_item(path: TagPath, region: Region) -> bool:
    return path.tag in ITEM_TAGS and bool(path.leads) and not region.holds_title


def _starts_with_byline(path: TagPath, region: Region) -> bool:
    """Check whether every element on the path looks like a comment: author or date, then a body."""
    has_body = region.blocks >= 2 * len(path.leads)
    return has_body and _is_item(path, region) and all(map(_is_byline, path.leads))


def _is_byline(block: Block) -> bool:
    is_short = len(block.text) <= MAX_BYLINE_LENGTH and not block.is_sentence
    return (
        is_short
        and block.path.tag not in HEADINGS
        and (block.linked > 0 or block.dated)
    )
