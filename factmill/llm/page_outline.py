"""Locate the main content of a single page by giving each container a DOM path and a score."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import xxhash

from factmill.llm.html_boxes import (
    AD_MARKERS,
    CONTAINERS,
    HEADINGS,
    LISTS,
    Box,
    parse_boxes,
)

# Tags and name tokens that indicate boilerplate.
_BOILERPLATE_MARKERS = AD_MARKERS | set(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager "
    "header masthead banner topbar footer contentinfo copyright "
    "aside sidebar complementary widget related recommended share sharing social "
    "notice cookie cookies consent alert dialog modal popup "
    "form search newsletter subscribe signup "
    "comment comments reply replies respond disqus".split()
)
# Boilerplate that often contains its own headline or article.
_SELF_CONTAINED_MARKERS = set(
    "header masthead banner aside footer comment comments".split()
)
# Tags and name tokens that indicate the article itself, and the wider content region.
_ARTICLE_MARKERS = {"article", "post", "entry", "story"}
_CONTENT_MARKERS = _ARTICLE_MARKERS | {"main", "content"}
_NUMBER = re.compile("[0-9]+")
# A list or container is a menu if more than this fraction of its text is link text.
_MENU_LINK_DENSITY = 0.7
# A headline may be up to this many blocks above its article, to allow for a byline or a date.
_MAX_HEADLINE_DISTANCE = 3
# Longer paths have their prefix replaced with a hash.
_MAX_PATH_LENGTH = 160


@dataclass
class _BoxStats:
    """Content statistics for a box. All counts are in characters."""

    # Non-link text, including boilerplate.
    prose: int = 0
    has_links: bool = False
    has_main: bool = False
    has_headline: bool = False
    has_content: bool = False
    # Excluding boilerplate: link text, non-link text, and non-link text outside subheadings.
    linked: int = 0
    plain: int = 0
    body: int = 0
    # Like ``plain``, but halved at each container as it propagates up the tree.
    weight: float = 0
    # Whether the box has text outside its nested containers.
    has_text: bool = False


class Outline:
    """A parsed page with boilerplate removed and containers identified by generalised path."""

    def __init__(self, html: str) -> None:
        boxes, self._blocks = parse_boxes(html)
        self._containers = _containers(boxes)
        self._tallies = {box: _BoxStats() for box in boxes}
        self._paths = _generalised_paths(
            boxes, self._containers, self._furniture(boxes)
        )

    def containers(self) -> list[tuple[str, int, int]]:
        """Return ``(path, content score, text hash)`` for each path that contains text.

        Named boxes that are not containers are also included, with a score of 0.
        """
        hashes = (box in self._paths and _hash(text) for text, box, _ in self._blocks)
        prefix_sums = list(accumulate(hashes, initial=0))
        hash_by_path = defaultdict(int)
        for box, path in self._paths.items():
            if box in self._containers or box.names and box.tag not in HEADINGS:
                hash_by_path[path] += prefix_sums[box.stop] - prefix_sums[box.first]
        scores = self._scores()
        return [
            (path, scores.get(path, 0), text_hash % 2**63)
            for path, text_hash in hash_by_path.items()
            if text_hash
        ]

    def main_text(
        self, content_paths: Sequence[str] = (), static_paths: Collection[str] = ()
    ) -> str:
        """Extract the text under the first match in ``content_paths``, or the top-scoring path.

        Excludes blocks under ``static_paths`` and includes a headline found just above the text.
        """
        page_paths = set(self._paths.values())
        scores = self._scores()
        best_path = max(
            scores, key=lambda path: (path not in static_paths, scores[path])
        )
        article_path = next(
            (path for path in content_paths if path in page_paths), best_path
        )
        retained_boxes, article_boxes = set(), set()
        for box, path in self._paths.items():
            if path == article_path or box.parent in article_boxes:
                article_boxes.add(box)
            if (
                path == article_path
                or not box.parent
                or box.parent in retained_boxes
                and path not in static_paths
            ):
                retained_boxes.add(box)
        blocks = [block for block in self._blocks if block.box in retained_boxes]
        article = [block for block in blocks if block.box in article_boxes]
        if article and all(block.box.tag != "h1" for block in article):
            preceding = blocks[: blocks.index(article[0])][-_MAX_HEADLINE_DISTANCE:]
            article = [block for block in preceding if block.box.tag == "h1"][
                -1:
            ] + article
        return "\n\n".join(block.text for block in article)

    def _furniture(self, boxes: list[Box]) -> set[Box]:
        """Aggregate box statistics bottom-up and return the boxes classified as boilerplate."""
        for text, box, link_chars in self._blocks:
            stats = self._tallies[box]
            link_chars = 0 if box.tag == "h1" else link_chars
            stats.prose = stats.plain = stats.weight = (
                stats.plain + len(text) - link_chars
            )
            stats.body = 0 if box.tag in HEADINGS - {"h1"} else stats.plain
            stats.linked += link_chars
            stats.has_links, stats.has_text = stats.linked > 0, stats.plain > 0
        page_prose = sum(box_stats.prose for box_stats in self._tallies.values())
        first_content = next(
            (
                b
                for b in boxes
                if _has_marker(b, _CONTENT_MARKERS) and not _is_marked_boilerplate(b)
            ),
            None,
        )

        boilerplate = set()
        for box in reversed(boxes[1:]):
            stats = self._tallies[box]
            parent_stats = self._tallies[box.parent]
            # Keep layout wrappers: they are often named after a sidebar, or are one big form.
            has_article = stats.has_headline + stats.has_content > _has_marker(
                box, _SELF_CONTAINED_MARKERS
            )
            is_wrapper = stats.has_main or has_article and 2 * stats.prose > page_prose
            if _is_marked_boilerplate(box) and not is_wrapper or _is_menu(box, stats):
                boilerplate.add(box)
            else:
                parent_stats.linked += stats.linked
                parent_stats.plain += stats.plain
                parent_stats.body += stats.body
                parent_stats.weight += stats.weight / (
                    2 if box in self._containers else 1
                )
                parent_stats.has_text |= stats.has_text and box not in self._containers
            parent_stats.prose += stats.prose
            parent_stats.has_links |= stats.has_links
            parent_stats.has_main |= stats.has_main or box.tag == "main"
            parent_stats.has_headline |= stats.has_headline or box.tag == "h1"
            parent_stats.has_content |= stats.has_content or box is first_content
        return boilerplate

    def _scores(self) -> dict[str, int]:
        """Return the content score of each container path, taking the maximum over its boxes."""
        under_headline = set()
        for previous, box in pairwise(
            b.box for b in self._blocks if b.box in self._paths
        ):
            if previous.tag == "h1":
                under_headline.add(box if box in self._containers else box.parent)
        scores: dict[str, int] = {}
        for box, path in self._paths.items():
            if box in self._containers:
                stats = self._tallies[box]
                # A box that contains only other containers is probably a layout wrapper.
                multiplier = (
                    1.5
                    if _has_marker(box, _CONTENT_MARKERS)
                    else 1 if stats.has_text else 2 / 3
                )
                multiplier += box in under_headline
                score = (
                    3 * stats.plain
                    if box.tag == "article"
                    else multiplier * stats.weight
                )
                scores[path] = max(scores.get(path, 0), round(score))
        return scores


def _has_marker(box: Box, markers: set[str]) -> bool:
    return box.tag in markers or not markers.isdisjoint(box.words)


def _is_marked_boilerplate(box: Box) -> bool:
    """Return whether a box is marked as boilerplate. An article's own header counts as content."""
    markers = _BOILERPLATE_MARKERS & {box.tag, *box.words}
    if markers == {"header"}:
        return (
            box.tag in CONTAINERS
            and not _has_marker(box, _ARTICLE_MARKERS)
            and not _has_marker(box.parent, _ARTICLE_MARKERS)
        )
    return bool(markers)


def _is_menu(box: Box, stats: _BoxStats) -> bool:
    if not stats.has_links or box.tag in ("article", "main", "td"):
        return False
    is_mostly_links = not stats.body or stats.linked > _MENU_LINK_DENSITY * (
        stats.linked + stats.plain
    )
    return is_mostly_links and (box.tag in LISTS or box.tag in CONTAINERS)


def _containers(boxes: list[Box]) -> set[Box]:
    """Return the boxes that could hold the whole article rather than a fragment of it.

    Unnamed sections are fragments. So are unnamed single-block ``div`` and ``td`` boxes, unless
    an unnamed ``div`` or ``td`` sibling contains multiple blocks.
    """
    unnamed = [box for box in boxes if box.tag in ("div", "td") and not box.names]
    layout_parents = {box.parent for box in unnamed if box.stop - box.first > 1}
    fragments = {box for box in unnamed if box.parent not in layout_parents}
    fragments |= {box for box in boxes if box.tag == "section" and not box.names}
    return {box for box in boxes if box.tag in CONTAINERS or not box.parent} - fragments


def _generalised_paths(
    boxes: list[Box], containers: set[Box], boilerplate: set[Box]
) -> dict[Box, str]:
    """Build a DOM path for each non-boilerplate box, such as ``body>div.page>article.post-#``.

    Numbers in names are masked so that pages from the same template share paths. Distinct
    containers whose paths would collide, such as two unnamed siblings, are disambiguated by
    position: ``div[2/3]``.
    """
    structural_boxes = set(containers)
    for box in reversed(boxes):
        if box in structural_boxes:
            structural_boxes.add(box.parent)
    selectors = {boxes[0]: ("body", 1)}
    variants = defaultdict(dict)
    for box in boxes:
        if box.parent in selectors and box not in boilerplate:
            selector = ".".join(
                [box.tag, *(_NUMBER.sub("#", name) for name in box.names)]
            )
            is_positional = (
                not box.names and box.tag != "article" and box in structural_boxes
            )
            positions = variants[box.parent, selector]
            selectors[box] = selector, positions.setdefault(
                box if is_positional else box.names, len(positions) + 1
            )
    paths = {}
    for box, (selector, position) in selectors.items():
        n_variants = len(variants[box.parent, selector])
        path = f"{paths[box.parent]}>{selector}" if box.parent else selector
        path += f"[{position}/{n_variants}]" * (n_variants > 1)
        paths[box] = (
            path
            if len(path) <= _MAX_PATH_LENGTH
            else f"{_hash(path):x}…{path[-_MAX_PATH_LENGTH // 2:]}"
        )
    return paths


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode())
