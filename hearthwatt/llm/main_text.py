"""Main-text extraction by tag-path ratios.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). An article's paragraphs share a
tag path with high text and punctuation density per parent element, unlike the paths of menus,
teasers and comments. For each page:

1. *Aggregate* the length and punctuation count of each path's non-link text, per parent element.
2. *Smooth* both over the path tree, so that a heading, list or one-word line inherits the scores
   of its sibling paragraphs.
3. *Combine* the two, and keep the paths that meet a *threshold* relative to the page's top score.

Pages are processed independently, so there is no shuffle and large sites cause no key skew.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthwatt.llm.html_blocks import HEADINGS, Block, TagPath, parse_page
from hearthwatt.llm.html_regions import Region, find_regions, find_titles
from hearthwatt.llm.tasks import Columns, map_chunks

THRESHOLD = 0.4
# Sentence punctuation in Latin, Arabic, Indic and East Asian scripts.
PUNCTUATION = ".,;:!?،؟।、。，！？"
# Decay factor for a score propagating into or out of a non-semantic container.
BOX_DECAY = 0.3
# Weights for text outside the article (if the page marks one up), text far from the title, and
# comment threads, which only count as content when the page has little else.
OUTSIDE_ARTICLE = 0.02
AWAY_FROM_TITLE = 0.15
IN_THREAD = 0.1


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars``.

    The text contains the article's blocks in document order, one per line, with character
    references decoded and whitespace collapsed. It is empty if the page is null, empty or all
    boilerplate. Malformed markup is parsed on a best-effort basis. Rows with null or duplicate ids
    are processed normally, and other columns are not read.

    Args:
        threshold: minimum score for a path to count as content, as a fraction of the top score.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        raw_pages = batch["html"].fill_null("").cast(pa.binary()).to_pylist()
        texts = [
            main_text(html.decode(errors="replace"), threshold) for html in raw_pages
        ]
        lengths = [len(text) for text in texts]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": lengths,
        }

    html_df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return map_chunks(
        html_df,
        extract_batch,
        "page_id long, url string, text string, n_chars long",
        "html",
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    paths, titles = page.paths, find_titles(page)
    regions = find_regions(page, titles)
    blocks, titles = (
        [block for block in candidates if not regions[block.path.number].is_furniture]
        for candidates in (page.blocks, titles)
    )
    densities = _compute_text_densities(paths, regions, blocks, titles)
    text_scores, punct_scores = (
        _smooth_scores(paths, regions, density) for density in densities
    )
    scores = [
        math.sqrt(text * punct)
        for text, punct in zip(text_scores, punct_scores, strict=True)
    ]
    min_score = threshold * max(scores)

    def is_prose(block: Block) -> bool:
        region = regions[block.path.number]
        return block.path.tag in HEADINGS or region.own_linked < 0.7 * region.own_length

    prose = [block for block in blocks if is_prose(block)]
    content = [block for block in prose if scores[block.path.number] >= min_score > 0]
    while len(content) > 1 and _is_orphan_heading(content[-1], regions):
        content.pop()
    return "\n".join(
        block.text for block in _find_preceding_title(content, prose, titles) + content
    )


def _is_orphan_heading(block: Block, regions: list[Region]) -> bool:
    """Check whether the last content block is just a heading for discarded links or comments."""
    return (
        block.path.tag in HEADINGS
        and regions[block.path.parent.number].last_block > block.number
    )


def _find_preceding_title(
    content: list[Block], prose: list[Block], titles: list[Block]
) -> list[Block]:
    """Return the title and lead paragraphs if they are in a separate container just before the body."""
    if (
        not content
        or content[0].path.tag in HEADINGS
        or not set(titles).isdisjoint(content)
    ):
        return []
    preceding = prose[: prose.index(content[0])][-3:]
    title = next((block for block in reversed(preceding) if block in titles), None)
    if title is None or title.linked:
        return []
    after_title = preceding[preceding.index(title) + 1 :]
    return [
        title,
        *(
            b
            for b in after_title
            if b.is_sentence and b.path.parent is title.path.parent
        ),
    ]


def _compute_text_densities(
    paths: list[TagPath],
    regions: list[Region],
    blocks: list[Block],
    titles: list[Block],
) -> tuple[list[float], list[float]]:
    """Return each path's non-link text and punctuation per parent element, weighted by location."""
    lengths = [0.0] * len(paths)
    punct_counts = [0.0] * len(paths)
    for block in blocks:
        non_link_length = len(block.text) - block.linked
        # Count the end of a block as punctuation, so unpunctuated text still gets a score.
        count = 1 + sum(map(block.text.count, PUNCTUATION))
        lengths[block.path.number] += non_link_length
        punct_counts[block.path.number] += count * non_link_length / len(block.text)

    article_blocks = [
        block for block in blocks if regions[block.path.number].in_article_or_main
    ]
    article_titles = [
        title for title in titles if regions[title.path.number].in_article_or_main
    ]
    # An article or main element without the title could equally be a comment or a teaser.
    outside_weight = BOX_DECAY if titles and not article_titles else OUTSIDE_ARTICLE
    outside_weight = (
        outside_weight
        if any(lengths[block.path.number] for block in article_blocks)
        else 1.0
    )
    near_title = _flag_paths_near_titles(article_titles or titles, paths, regions)
    for path, region in zip(paths, regions, strict=True):
        weight = 1.0 if region.in_article_or_main else outside_weight
        weight *= 1.0 if near_title[path.number] else AWAY_FROM_TITLE
        weight *= IN_THREAD if region.in_thread else 1.0
        weight /= (path.parent or path).elements
        lengths[path.number] *= weight
        punct_counts[path.number] *= weight
    return lengths, punct_counts


def _flag_paths_near_titles(
    titles: list[Block], paths: list[TagPath], regions: list[Region]
) -> list[bool]:
    """Flag the paths that follow a title within its nearest ancestor that also has body text."""
    in_scope, visited = [False] * len(paths), set()
    for title in titles:
        ancestor = title.path.parent
        min_length = 2 * regions[title.path.number].own_length
        while ancestor.parent and ancestor not in visited:
            if (
                regions[ancestor.number].holds_sentence
                or regions[ancestor.number].length > min_length
            ):
                break
            visited.add(ancestor)
            ancestor = ancestor.parent
        in_scope[ancestor.number] |= ancestor not in visited
    for path in paths[1:]:
        in_scope[path.number] |= in_scope[path.parent.number]
    first_title_idx = titles[0].number if titles else 0
    return [
        flag and r.last_block >= first_title_idx
        for flag, r in zip(in_scope, regions, strict=True)
    ]


def _smooth_scores(
    paths: list[TagPath], regions: list[Region], scores: list[float]
) -> list[float]:
    """Propagate maximum weighted scores through the tree in place, bottom-up and then top-down."""
    weights = [_get_propagation_weights(path, regions) for path in paths]
    for path in reversed(paths[1:]):
        parent_idx = path.parent.number
        scores[parent_idx] = max(
            scores[parent_idx], scores[path.number] * weights[path.number][0]
        )
    for path in paths[1:]:
        parent_idx = path.parent.number
        scores[path.number] = max(
            scores[path.number], scores[parent_idx] * weights[path.number][1]
        )
    return scores


def _get_propagation_weights(
    path: TagPath, regions: list[Region]
) -> tuple[float, float]:
    """Return a path's (child-to-parent, parent-to-child) score propagation weights."""
    region = regions[path.number]
    is_post = region.in_thread and not regions[path.parent.number].in_thread
    if is_post or path.tag in ("article", "main"):
        return 0.0, BOX_DECAY
    if path.tag == "td":
        return (1.0 if region.in_article else BOX_DECAY), 1.0
    if path.tag not in ("div", "section"):
        return 1.0, 1.0
    if region.in_article:
        num_paragraphs = sum(
            child.elements for child in path.children.values() if child.tag == "p"
        )
        is_embed = (
            path.names and path.tag == "div" and num_paragraphs < 2 * path.elements
        )
        return 1.0, (BOX_DECAY if is_embed else 1.0)
    if not path.names and region.blocks == 1 and path.parent.parent is not None:
        return 1.0, 1.0
    is_paragraph_like = not path.children and path.elements > path.parent.elements
    return (1.0 if is_paragraph_like else BOX_DECAY), BOX_DECAY
