"""Extract the main text of web pages using tag-path ratios (Wu et al., "Web news extraction via path ratios").

Text blocks that share a root-to-leaf tag path have the same role in a page. Text length and punctuation counts are
aggregated per path, smoothed within and across neighbouring containers, and combined with tag and attribute
heuristics into a score. Paths that score close to the maximum are treated as the article. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from string import digits

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clickmill.llm.batches import map_texts
from clickmill.llm.rows import with_struct_fields

# HTML elements grouped by layout role.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _BOILERPLATE_TAGS | _HEADING_TAGS).union(
    "address blockquote caption dd details dl dt fieldset figcaption figure header hgroup".split(),
    "li ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
_PATH_EXCLUDED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in an element's names (class, id, role, etc.) that identify ads, other boilerplate and the article.
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS.union(
    """breadcrumb breadcrumbs comment comments contentinfo footer masthead nav navbar newsletter pager pagination popup
    promo replies sidebar signup subscribe toolbar topbar""".split()
)
# Ambiguous keywords: they suggest boilerplate, but may also be the topic of an article section.
_LIKELY_BOILERPLATE_WORDS = frozenset(
    """alert banner complementary consent cookie cookies copyright dialog discussion foot gdpr menu modal navigation
    notice related reply share sharing side social sponsor widget""".split()
)
_HEADER_WORDS = frozenset("head header".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Headings that start a comment section. A bare "Comments" counts as an article section if another section follows.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"\d+ (?:comments?|repl(?:y|ies))|comments \(\d+\)|(?:readers?'? |user )?comments|leave a (?:comment|reply)",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_PUNCTUATION = ".,;:!?。，、！？"

# Paths with a higher fraction of link text are treated as navigation.
MAX_LINK_DENSITY = 2 / 3
# Container score multiplier, applied once per article signal: <main>, <article> and the headline.
MARKUP_BONUS = 5
# Score weights for a path with an ambiguous keyword, and for one where that keyword is only a section's anchor id.
LIKELY_BOILERPLATE_WEIGHT = 0.05
ANCHORED_WEIGHT = 0.8


def extract_main_text(
    pages_df: DataFrame, html_col: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the page's main content, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. A path counts as content if its score is at
    least ``threshold`` times the page's highest score, so tied paths are all kept.

    Returns one row per input row, including duplicates. Null or empty HTML, or a page with only
    boilerplate, yields an empty string. Malformed markup is parsed leniently, and there is no limit on page
    length or nesting depth. Other columns are preserved, except that output columns overwrite existing ones.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [_extract_page_text(html, threshold) for html in html_batch.to_pylist()]
        columns = [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        return pa.StructArray.from_arrays(columns, ["text", "n_chars"])

    return with_struct_fields(
        pages_df, map_texts(extract_batch, "text string, n_chars long", col(html_col))
    )


@dataclass
class _TextStats:
    blocks: int = 0
    length: int = 0
    linked: int = 0
    punctuation: int = 0
    headings: int = 0
    headlines: int = 0
    article_headlines: int = 0

    def add(self, other: _TextStats) -> None:
        self.blocks += other.blocks
        self.length += other.length
        self.linked += other.linked
        self.punctuation += other.punctuation
        self.headings += other.headings
        self.headlines += other.headlines
        self.article_headlines += other.article_headlines


@dataclass(eq=False)
class _CommentSection:
    """A comment section, from its ``heading`` to the end of the enclosing element at ``depth``."""

    heading: str
    depth: int
    is_sure: bool
    is_chapter: bool = False


@dataclass(eq=False)
class _TagPath:
    """A tag path with its element count and text statistics, both direct (``own``) and for its subtree (``below``).

    ``trust`` is a score weight between 0 and 1, derived from the path's own tag and attributes.
    """

    tag: str
    parent: _TagPath | None = None
    in_main: bool = False
    in_article: bool = False
    trust: float = 1.0
    has_doubtful_id: bool = False
    comments: _CommentSection | None = None
    elements: int = 0
    own: _TextStats = field(default_factory=_TextStats)
    below: _TextStats = field(default_factory=_TextStats)

    def trust_in(self, tag: str, name_words: set[str], id_words: set[str]) -> float:
        """Return the weight of a child element, given its tag and the words in its names and id."""
        all_words = name_words | id_words
        is_header = tag == "header" or bool(all_words & _HEADER_WORDS)
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or bool(all_words & _BOILERPLATE_WORDS)
            or (
                is_header
                and not (self.in_main or self.in_article or all_words & _ARTICLE_WORDS)
            )
            or (tag == "article" and self.in_article)
        )
        return (
            0.0
            if is_boilerplate
            else (
                LIKELY_BOILERPLATE_WEIGHT
                if tag == "form" or name_words & _LIKELY_BOILERPLATE_WORDS
                else 1.0
            )
        )


def _extract_name_words(
    tag: str, attributes: dict[str, str | None]
) -> tuple[set[str], set[str]]:
    """Return the words in an element's names (class, role, itemprop, ARIA label, custom tag) and those in its id."""
    # Heading ids repeat the heading text, as an article's aria-label may. Neither is a layout signal.
    names = [
        value
        for name, value in attributes.items()
        if value and name in ("class", "role", "itemprop")
    ]
    if (label := attributes.get("aria-label")) and label.isalpha():
        names.append(label)
    if "-" in tag:
        names.append(tag)
    return _tokenize_names(names), _tokenize_names(
        [] if tag in _HEADING_TAGS else [attributes.get("id") or ""]
    )


def _tokenize_names(names: list[str]) -> set[str]:
    """Split names into lowercase words, dropping modifier classes and trailing digits."""
    return {
        word.lower().rstrip(digits)
        for name in names
        for word in _NAME_WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", name))
    }


class _PageParser(HTMLParser):
    """Collect a page's text blocks and their tag paths. Parents precede their children in ``paths``."""

    def __init__(self) -> None:
        super().__init__()
        root = _TagPath("body", elements=1)
        self.paths = {None: root}
        self.blocks: list[tuple[_TagPath, str]] = []
        self._open = [("body", root, False)]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._comments: _CommentSection | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PATH_EXCLUDED_TAGS:
            if tag in ("br", "hr"):
                self.end_block()
            return
        while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1][1].tag, ()):
            self.handle_endtag(self._open[-1][1].tag)
        _, path, is_hidden = self._open[-1]
        attributes = dict(attrs)
        name_words, id_words = _extract_name_words(tag, attributes)
        is_hidden |= tag in _NON_CONTENT_TAGS or "hidden" in attributes
        is_hidden |= bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
        if tag in _BLOCK_TAGS or (
            "-" in tag and path.trust_in(tag, name_words, id_words) < 1
        ):
            self.end_block()
            # Containers without a class differ only by position, so each gets its own path.
            name = attributes.get("class") or (
                len(self.paths) if tag in _CONTAINER_TAGS and tag != "section" else None
            )
            boilerplate_signals = (
                path.trust_in(tag, name_words, id_words),
                bool(id_words & _LIKELY_BOILERPLATE_WORDS),
                self._comments,
            )
            is_main = "main" in (tag, attributes.get("role"))
            path = self._step(
                path, tag, name or attributes.get("id"), is_main, *boilerplate_signals
            )
        elif (name_words | id_words) & _ADVERT_WORDS:
            is_hidden = True
        elif tag == "a" and "href" not in attributes:
            return
        self._open.append((tag, path, is_hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1][1] is not self._open[-2][1]:
                if (
                    tag not in _BLOCK_TAGS
                    and tag not in _NON_CONTENT_TAGS
                    and "-" not in tag
                ):
                    return
                self.end_block()
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1
            if self._comments and len(self._open) < self._comments.depth:
                self._comments = None
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1][1]
            is_heading = path.tag in _HEADING_TAGS
            is_headline = path.tag == "h1"
            if path := (
                self._heading_path(path, text)
                if is_heading and not is_headline
                else path
            ):
                link_length = 0 if is_heading else min(self._linked, len(text))
                punctuation_count = sum(map(text.count, _PUNCTUATION))
                heading_flags = is_heading, is_headline, is_headline and path.in_article
                path.own.add(
                    _TextStats(
                        1, len(text), link_length, punctuation_count, *heading_flags
                    )
                )
                self.blocks.append((path, text))
        self._pieces, self._linked = [], 0

    def _heading_path(self, path: _TagPath, text: str) -> _TagPath | None:
        """Track comment section boundaries and return the heading's path, or None if it cannot be content."""
        comments = self._comments
        is_bare_heading = text.lower() == "comments"
        if not _COMMENTS_HEADING_PATTERN.fullmatch(text):
            if (
                comments
                and not comments.is_sure
                and path.tag <= comments.heading
                and path.parent.comments is None
            ):
                comments.is_chapter, self._comments = True, None
            return path
        # A heading that is a link or directly follows a title is just a comment count above the article body.
        if (
            comments
            or self._linked
            or not self.blocks
            or self.blocks[-1][0].tag in _HEADING_TAGS
        ):
            return None
        self._comments = _CommentSection(
            path.tag,
            [entry[1] for entry in self._open].index(path),
            not is_bare_heading,
        )
        return self._step(
            path.parent, path.tag, None, False, path.trust, False, self._comments
        )

    def _step(
        self,
        parent: _TagPath,
        tag: str,
        name: str | int | None,
        is_main: bool,
        *boilerplate_signals: object,
    ) -> _TagPath:
        """Get or create an element's path and increment its count. Boilerplate never shares a path with same-named content."""
        path_key = (parent, tag, name, is_main, *boilerplate_signals)
        if path_key not in self.paths:
            in_main = parent.in_main or is_main
            in_article = parent.in_article or tag == "article"
            self.paths[path_key] = _TagPath(
                tag, parent, in_main, in_article, *boilerplate_signals
            )
        self.paths[path_key].elements += 1
        return self.paths[path_key]


def _extract_page_text(html: str, threshold: float) -> str:
    parser = _PageParser()
    parser.feed(re.sub(r"&#\d{100,};?", "�", html))
    parser.close()
    parser.end_block()
    paths = list(parser.paths.values())
    weights = _compute_path_weights(paths)
    scores = _score_paths(paths, weights)
    min_score = threshold * max(
        (
            score
            for path, score in scores.items()
            if weights[path] > LIKELY_BOILERPLATE_WEIGHT
        ),
        default=math.inf,
    )
    return "\n".join(
        text for path, text in parser.blocks if scores.get(path, -1) >= min_score
    )


def _compute_path_weights(paths: list[_TagPath]) -> dict[_TagPath, float]:
    """Return the product of the weights along each path, omitting paths where it is zero.

    Page wrappers get full weight regardless of their names. A wrapper contains a headline and most of the text, or
    is a generic container around the article with the page's only headline. If no heading has enough weight, a second
    pass lets any heading qualify a down-weighted element as a wrapper, such as a form around the whole page.
    """
    for path in reversed(paths):
        path.below.add(path.own)
        if path.parent:
            path.parent.below.add(path.below)
    root, *descendants = paths

    def get_local_weight(path: _TagPath, allow_any_heading: bool) -> float:
        contains_article = (
            path.below.article_headlines == root.below.headlines == 1
            and not path.in_article
        )
        has_title = path.below.headlines or (
            allow_any_heading and path.trust and path.below.headings
        )
        is_wrapper = has_title and path.below.length > root.below.length / 2
        if is_wrapper or (contains_article and path.tag not in _BOILERPLATE_TAGS):
            return 1.0
        if path.comments and not path.comments.is_chapter:
            return 0.0
        is_section = path.tag == "section" or (path.in_article and path.below.headings)
        return (
            min(
                path.trust, ANCHORED_WEIGHT if is_section else LIKELY_BOILERPLATE_WEIGHT
            )
            if path.has_doubtful_id
            else path.trust
        )

    for allow_any_heading in (False, True):
        weights = {root: 1.0}
        for path in descendants:
            if weight := weights.get(path.parent, 0) * get_local_weight(
                path, allow_any_heading
            ):
                weights[path] = weight
        if any(
            path.own.headings and weight > LIKELY_BOILERPLATE_WEIGHT
            for path, weight in weights.items()
        ):
            break
    return weights


def _score_paths(
    paths: list[_TagPath], weights: dict[_TagPath, float]
) -> dict[_TagPath, float]:
    """Score every path that has a nonzero weight and contains prose.

    Smoothing aggregates the statistics of all paths in a container and lets a nested container inherit its
    parent's score. This keeps short headings, list items and table cells with the surrounding paragraphs.
    """
    root, *descendants = weights
    container_by_path = {root: root}
    for path in descendants:
        parent_container = container_by_path[path.parent]
        is_container = path.tag in _CONTAINER_TAGS and (
            path.below.blocks > path.elements or parent_container is root
        )
        # Outside the headline's container, list items with whole paragraphs (e.g. comments) are scored separately.
        is_container |= path.tag == "li" and not (
            path.own.blocks
            or parent_container is root
            or parent_container.below.headlines
        )
        is_standalone = path.tag in ("article", "main") or (
            is_container and not path.in_article
        )
        container_by_path[path] = (
            path
            if is_standalone
            or weights[path] <= LIKELY_BOILERPLATE_WEIGHT < weights[parent_container]
            else parent_container
        )

    prose_paths = [
        path
        for path in weights
        if path.own.blocks and path.own.linked <= MAX_LINK_DENSITY * path.own.length
    ]
    container_stats = {path: _TextStats() for path in container_by_path.values()}
    for path in prose_paths:
        container_stats[container_by_path[path]].add(path.own)

    scores, max_child_scores = {}, Counter()
    for path, stats in container_stats.items():
        parent_container = container_by_path.get(path.parent, root)
        has_title = bool(
            stats.headlines
            or (
                parent_container is not root
                and container_stats[parent_container].headlines
            )
        )
        scores[path] = _fuse_ratios(stats, path.elements) * MARKUP_BONUS ** (
            path.in_main + path.in_article + has_title
        )
        if parent_container is not root:
            max_child_scores[parent_container] = max(
                max_child_scores[parent_container], scores[path] * weights[path]
            )
            scores[path] = max(scores[path], scores[parent_container])
    forward_edges = list(
        _find_continuations(
            paths,
            container_stats.keys()
            & {path for path in weights if weights[path] > LIKELY_BOILERPLATE_WEIGHT},
        )
    )
    backward_edges = [
        (later, earlier, similarity)
        for earlier, later, similarity in reversed(forward_edges)
    ]
    for source, target, similarity in forward_edges + backward_edges:
        scores[target] = max(scores[target], scores[source] * similarity)
    return {
        path: weights[path]
        * max(
            scores[container_by_path[path]],
            max_child_scores[container_by_path[path]] * (path.tag == "h1"),
        )
        for path in prose_paths
    }


def _find_continuations(
    paths: list[_TagPath], containers: set[_TagPath]
) -> Iterator[tuple[_TagPath, _TagPath, float]]:
    """Yield sibling containers separated only by boilerplate or an image, with the similarity of their paragraph ratios."""
    ratios = {
        path.parent: _fuse_ratios(path.own, path.elements)
        for path in paths
        if path.tag == "p" and path.own.blocks
    }
    previous_by_parent: dict[_TagPath | None, tuple[_TagPath | None, bool]] = {}
    for path in paths:
        previous, is_separated = previous_by_parent.get(path.parent, (None, False))
        if path in containers and ratios.get(path):
            if previous and is_separated and previous.tag == path.tag:
                yield previous, path, min(ratios[previous], ratios[path]) / max(
                    ratios[previous], ratios[path]
                )
            previous_by_parent[path.parent] = path, False
        else:
            previous_by_parent[path.parent] = (
                previous if path.trust < 1 or not path.below.length else None
            ), True


def _fuse_ratios(stats: _TextStats, num_elements: int) -> float:
    """Return the geometric mean of the per-element text ratio and punctuation ratio."""
    text_ratio = (stats.length - stats.linked) / num_elements
    punctuation_ratio = 1 + stats.punctuation / num_elements
    return (text_ratio * punctuation_ratio) ** 0.5
