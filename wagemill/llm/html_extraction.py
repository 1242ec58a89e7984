"""Main-text extraction from web pages, using per-host template detection.

When a page is scored in isolation, a long sidebar or comment thread can outscore a short article.
Pages from the same host share templates, so each page scores its containers and votes for the DOM
path (tags and classes) of the best one. Spark aggregates the votes per host, and a second pass
extracts the text at the winning paths. The aggregation also detects paths inside the article whose
text is identical on every page, such as notices, and these static paths are excluded.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from wagemill.llm.html_blocks import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    parse_blocks,
)
from wagemill.llm.passes import passes_over
from wagemill.llm.tasks import map_texts
from wagemill.relational.keyed import broadcast_if_small, lookup, summarize, union_all
from wagemill.sources.scratch import materialize

# Decay applied to a block's score each time it propagates to the next enclosing container.
ANCESTOR_SCORE_DECAY = 0.6

# Score multipliers for a container that is marked as an article, has text directly below an h1,
# or is nested in boilerplate, respectively.
ARTICLE_BONUS = 1.5
HEADLINE_BONUS = 2.0
BOILERPLATE_PENALTY = 0.01

# Blocks other than paragraphs and headings are treated as navigation above this link density.
MAX_LINK_DENSITY = 0.7

# A host may have several templates, so any path with this fraction of the top path's votes wins.
MIN_VOTE_SHARE = 0.2

# Minimum number of pages, not all with the same article, needed to treat a path's text as static.
MIN_STATIC_TEXT_PAGES = 3

_HOST_HASH = r"""xxhash64(lower(regexp_extract(
    coalesce(url, ''), r'^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)', 1)))"""
_EMPTY_HOST_HASH = "xxhash64('')"

# Ids may be null or duplicated, so pages are keyed by host and content hash.
_PAGE_COLUMNS = (
    f"{_HOST_HASH} AS host",
    "unhex(sha2(html, 256)) AS digest",
    "html AS text",
)
_PAGE_VOTE_SCHEMA = """host long, digest binary, vote long, article long,
    parts array<struct<path long, content long>>, paths array<long>"""


def infer_host_templates(page_votes: DataFrame) -> DataFrame:
    """Return the winning and static paths of each ``host``; ``votes`` is null for static paths."""
    valid_votes = page_votes.filter("vote IS NOT NULL")
    vote_counts = summarize(valid_votes, ["host", "vote AS path"], "count(*) AS votes")
    winning_paths = lookup(
        vote_counts, summarize(vote_counts, ["host"], "max(votes) AS most"), ["host"]
    ).filter(f"votes >= greatest(2, {MIN_VOTE_SHARE} * most)")
    static_paths = summarize(
        valid_votes.selectExpr("host", "article", "inline(parts)"),
        ["host", "path"],
        "count(*) AS pages",
        "min(content) = max(content) AND min(article) < max(article) AS is_constant",
    ).filter(f"is_constant AND pages >= {MIN_STATIC_TEXT_PAGES}")
    return union_all(
        [
            winning_paths.select("host", "path", "votes"),
            static_paths.select("host", "path"),
        ]
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Blocks are in document order, separated by a blank line. Character references are decoded, and
    whitespace within a block is collapsed to a single space. Null, empty and boilerplate-only pages
    yield empty text. A page without a host is scored in isolation. Every row votes, including
    duplicates, and ties are broken by path hash. Other columns are ignored, and empty input
    produces empty output.
    """
    keyed_pages = pages.selectExpr("bigint(page_id) page_id", "url", *_PAGE_COLUMNS)
    with passes_over(pages) as persist_result:
        pages_with_host = keyed_pages.filter(f"host <> {_EMPTY_HOST_HASH}").select(
            "host", "digest", "text"
        )
        page_votes = materialize(
            map_texts(pages_with_host, _compute_vote_batch, _PAGE_VOTE_SCHEMA)
        )
        overrides = persist_result(
            _match_templates_to_pages(
                page_votes, materialize(infer_host_templates(page_votes))
            )
        )
    overrides_size = (
        overrides.selectExpr("sum(1 + size(winning) + size(fixed))").first()[0] or 0
    )
    pages_with_overrides = keyed_pages.join(
        broadcast_if_small(overrides, overrides_size), ["host", "digest"], "left"
    )
    return map_texts(
        pages_with_overrides,
        _extract_text_batch,
        "page_id long, url string, text string",
    )


def select_article_blocks(
    blocks: Sequence[TextBlock],
    winning_paths: Sequence[int] = (),
    static_paths: Collection[int] = (),
) -> tuple[int | None, list[TextBlock]]:
    """Return the article's path and its blocks, excluding those under ``static_paths``.

    Uses the first of ``winning_paths`` on the page, falling back to the page's top-scoring path.
    """
    scores = _score_containers(blocks)
    candidate_paths = {container.path for container in scores}
    path = next((path for path in winning_paths if path in candidate_paths), None)
    if path is None and any(scores.values()):
        path = _expand_to_article(max(scores, key=scores.get)).path
    indices = [
        i
        for i, block in enumerate(blocks)
        if _is_article_block(block, path, static_paths)
    ]
    if indices and indices[0] and _is_title(blocks[indices[0] - 1], blocks[indices[0]]):
        indices.insert(0, indices[0] - 1)
    return path, [blocks[i] for i in indices]


def _match_templates_to_pages(page_votes: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each page's ``winning`` paths, ranked by votes, and its static (``fixed``) paths.

    A page that voted for its top winning path and has no static paths needs no override and is
    omitted.
    """
    page_paths = page_votes.selectExpr(
        "host", "digest", "vote", "explode(paths) AS path"
    )
    ranked_paths_expr = (
        "collect_set(struct(-votes AS rank, path)) FILTER (WHERE votes IS NOT NULL)"
    )
    matches = summarize(
        page_paths.join(
            broadcast_if_small(templates, templates.count()), ["host", "path"]
        ),
        ["host", "digest", "vote"],
        f"sort_array({ranked_paths_expr}).path AS winning",
        "collect_set(path) FILTER (WHERE votes IS NULL) AS fixed",
    )
    return matches.filter("size(fixed) > 0 OR NOT get(winning, 0) <=> vote").drop(
        "vote"
    )


def _score_containers(blocks: Sequence[TextBlock]) -> dict[Element, float]:
    """Score containers by non-link text length, propagated up to the nearest boilerplate element."""
    scores: dict[Element, float] = Counter()
    for block in blocks:
        block_score = len(block.text) * (1 - block.link_share)
        for element in _iter_content_ancestors(block.element):
            if element.tag in CONTAINER_TAGS or element.parent is None:
                scores[element] += block_score
                block_score *= ANCESTOR_SCORE_DECAY
    headline_containers = {
        title.element.parent
        for title, next_block in pairwise(blocks)
        if title.element.tag == "h1"
        and title.element.parent is next_block.element.parent
    }
    for container in headline_containers & scores.keys():
        scores[container] *= HEADLINE_BONUS
    return {
        container: score * _container_weight(container)
        for container, score in scores.items()
    }


def _container_weight(container: Element) -> float:
    """Return a container's score multiplier.

    A boilerplate element may wrap the whole page, so an article inside one keeps a small weight.
    """
    *_, outermost = _iter_content_ancestors(container)
    if outermost.parent is None:
        return ARTICLE_BONUS if container.is_article else 1
    is_plausible = (
        container.tag in ("article", "main") or outermost.parent.tag == "form"
    )
    return BOILERPLATE_PENALTY * (container.is_article and is_plausible)


def _expand_to_article(container: Element) -> Element:
    """Return the enclosing ``article`` element, which includes the title, or else the container."""
    return next(
        (
            ancestor
            for ancestor in _iter_content_ancestors(container)
            if ancestor.tag == "article"
        ),
        container,
    )


def _iter_content_ancestors(element: Element | None) -> Iterator[Element]:
    while element and not element.is_furniture:
        yield element
        element = element.parent


def _is_article_block(
    block: TextBlock, path: int | None, static_paths: Collection[int]
) -> bool:
    if block.link_share > MAX_LINK_DENSITY and block.element.tag not in {
        "p",
        *HEADING_TAGS,
    }:
        return False
    for element in _iter_content_ancestors(block.element):
        if element.path == path or element.path in static_paths:
            return element.path == path
    return False


def _is_title(block: TextBlock, first_block: TextBlock) -> bool:
    """Check whether a sibling heading just before the article container is its only title."""
    is_heading = block.element.tag in ("h1", "h2") and not block.element.is_furniture
    is_sibling = any(
        ancestor is block.element.parent
        for ancestor in _iter_content_ancestors(first_block.element)
    )
    return (
        is_heading
        and is_sibling
        and not block.link_share
        and first_block.element.tag != "h1"
    )


def _group_texts_by_class_path(
    blocks: Sequence[TextBlock], path: int
) -> dict[int, list[str]]:
    """Group the article's texts by the path of each enclosing non-heading element with a class."""
    texts_by_path = defaultdict(list)
    for block in blocks:
        for element in _iter_content_ancestors(block.element):
            if element.path == path:
                break
            if element.has_class and element.tag not in HEADING_TAGS:
                texts_by_path[element.path].append(block.text)
    return texts_by_path


def _hash_texts(texts: Sequence[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(texts).encode()) >> 1


def _compute_page_vote(html: str) -> tuple:
    """Return a page's vote, article hash, per-path text hashes, and all paths that enclose text."""
    blocks = parse_blocks(html)
    paths = list(
        {
            element.path
            for block in blocks
            for element in _iter_content_ancestors(block.element)
        }
    )
    vote, article = select_article_blocks(blocks)
    if not article:
        return None, None, [], paths
    text_hashes = [
        (path, _hash_texts(texts))
        for path, texts in _group_texts_by_class_path(article, vote).items()
    ]
    return vote, _hash_texts([block.text for block in article]), text_hashes, paths


def _compute_vote_batch(rows: pa.RecordBatch) -> list:
    page_votes = map(_compute_page_vote, rows["text"].to_pylist())
    return [rows["host"], rows["digest"], *map(list, zip(*page_votes))]


def _extract_text_batch(rows: pa.RecordBatch) -> list:
    texts = []
    for page in rows.select(["text", "winning", "fixed"]).to_pylist():
        blocks = parse_blocks(page["text"])
        _, article = select_article_blocks(
            blocks, page["winning"] or (), page["fixed"] or ()
        )
        texts.append("\n\n".join(block.text for block in article))
    return [rows["page_id"], rows["url"], texts]
