"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011)."""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.llm.batches import apply_arrow_udf, to_python_strings

# HTML tag categories. Only containers can be selected as content, so a paragraph never outranks its article.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
CONTAINER_TAGS = (
    frozenset("article body center div main section td".split()) | BOILERPLATE_TAGS
)
LIST_TAGS = frozenset("dl ol ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dt fieldset figcaption figure".split()
)
BLOCK_TAGS |= (
    frozenset("hr li p pre summary table th tr".split())
    | CONTAINER_TAGS
    | LIST_TAGS
    | HEADING_TAGS
)

# Handles omitted end tags: start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("menu", "ol", "ul")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset("""
    ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies share sidebar social sponsor sponsored subscribe toolbar
    """.split())
# Classes such as has-sidebar, tag-cookies or entry-header describe the article and do not indicate boilerplate.
DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)((category|has|no|tag|with)[-_]\S*|(article|entry|post|story)[-_]+header)"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
TAG_START = re.compile(r"<[A-Za-z/!?]")
OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
MENU_LINK_RATIO = 0.8
MIN_CORE_FRACTION = 0.1
# A standalone paragraph above this character count is too long to be a notice or a footer.
MAX_NOTICE_CHARS = 600


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each row's full ``html`` into ``text``; see :func:`main_text`.

    Null pages, empty pages and pages without an article produce an empty string. All rows and other columns are
    preserved, and an existing ``text`` column is overwritten. No shuffle is required.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(main_text, to_python_strings(batch)), pa.string())

    return pages.withColumn(
        "text", apply_arrow_udf(extract_batch, "string", col("html"))
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    Character references are decoded and whitespace is collapsed. Hidden elements, elements marked as boilerplate
    and lists that are nearly all links are ignored. Content is selected from the rest by text density, so the
    article needs no specific tag or name. Malformed markup is tolerated.
    """
    nodes = _Tree(html).nodes
    _compute_densities(nodes)
    content_roots = _select_content_roots(nodes)
    blocks, block_ends, index = [[]], [], 0
    while index < len(nodes):
        node = nodes[index]
        while block_ends and block_ends[-1] <= index:
            block_ends.pop()
            blocks.append([])
        if index in content_roots or block_ends and node.tag in BLOCK_TAGS:
            block_ends.append(node.end)
            blocks.append([])
        if block_ends:
            blocks[-1].append(node.text)
        index = node.end if node.dropped else index + 1
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


@dataclass(slots=True)
class _Node:
    """An element or text node. Nodes are indexed in document order, and ``end`` is the exclusive end of the subtree.

    ``blocks`` counts the text blocks in the subtree. ``paragraphs`` counts the children that are line breaks or single
    non-heading blocks. ``own_chars`` counts characters outside nested containers. ``furniture`` flags boilerplate.
    """

    tag: str
    parent: int
    end: int
    text: str = ""
    furniture: bool = False
    is_menu: bool = False
    is_main: bool = False
    dropped: bool = False
    headlined: bool = False
    holds_main: bool = False
    holds_menu: bool = False
    has_inline_text: bool = False
    blocks: int = 0
    paragraphs: int = 0
    chars: int = 0
    own_chars: int = 0
    headline_chars: int = 0
    tags: int = 0
    link_chars: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0


class _Tree(HTMLParser):
    """Parser that builds a page's node tree under a synthetic ``body`` root."""

    def __init__(self, html: str):
        super().__init__()
        self.nodes = [_Node("body", 0, 1)]
        self._open = [0]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list)
        self._headline_seen = False
        truncated_tag = TAG_START.search(html, html.rfind(">") + 1)
        self.feed(
            OVERLONG_CHAR_REFERENCE.sub(
                "\N{REPLACEMENT CHARACTER}",
                html[: truncated_tag.start()] if truncated_tag else html,
            )
        )
        self.close()
        self._end(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS:
            close_index, boundary_index = (
                self._innermost(*tags) for tags in IMPLIED_END_TAGS[tag]
            )
            if close_index > boundary_index:
                self._end(close_index)
        node = self._add(tag, " " if tag == "br" else "")
        self._mark(node, {name: value or "" for name, value in attrs})
        if tag == "h1" and not self._headline_seen:
            self._mark_first_headline()
        if tag not in VOID_TAGS:
            self._open.append(node.end - 1)
            self._open_by_tag[tag].append(node.end - 1)

    def handle_endtag(self, tag: str) -> None:
        if index := self._innermost(tag):
            self._end(index)

    def handle_data(self, data: str) -> None:
        self._add("", data).chars = len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment regardless of its content, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str, text: str) -> _Node:
        self.nodes.append(_Node(tag, self._open[-1], len(self.nodes) + 1, text))
        return self.nodes[-1]

    def _mark(self, node: _Node, attrs: dict[str, str]) -> None:
        """Set node flags from the tag and attributes. Classes inside code are syntax highlighting and are ignored."""
        markers = BOILERPLATE_TAGS & {node.tag}
        if attrs and not self._innermost("pre", "code"):
            names = DESCRIPTIVE_CLASS.sub(
                "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            )
            markers |= BOILERPLATE_KEYWORDS.intersection(
                map(str.lower, NAME_WORD.findall(names))
            )
        if "header" in markers and self._innermost("article", "main"):
            markers -= {"header"}
        node.furniture = bool(markers)
        node.is_main = node.holds_main = "main" in (node.tag, attrs.get("role"))
        node.dropped = (
            node.tag in NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(HIDDEN_STYLE.search(attrs.get("style", "")))
        )

    def _mark_first_headline(self) -> None:
        """Keep the article containing the page's first headline, even if its ancestors are marked as boilerplate."""
        article = self._innermost("article")
        if not self._innermost("aside", "nav") and (
            article or not self._innermost("header")
        ):
            self._headline_seen = True
            self.nodes[article].holds_main = True

    def _innermost(self, *tags: str) -> int:
        return max(
            (self._open_by_tag[tag][-1] for tag in tags if self._open_by_tag[tag]),
            default=0,
        )

    def _end(self, index: int) -> None:
        while self._open and self._open[-1] >= index:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            del self._open_by_tag[node.tag][-1:]


def _compute_densities(nodes: list[_Node]) -> None:
    """Drop boilerplate, aggregate the remaining counts per subtree, and compute densities and density sums."""
    total_chars = sum(node.chars for node in nodes if not nodes[node.parent].dropped)
    for node in reversed(nodes[1:]):
        if node.tag == "h1":
            node.headlined, node.headline_chars = True, node.chars
        node.link_chars = node.chars if node.tag == "a" else node.link_chars
        is_link_heavy = (
            node.links > 1 and node.link_chars > MENU_LINK_RATIO * node.chars
        )
        node.is_menu = (
            node.tag == "nav" or is_link_heavy and node.tag in LIST_TAGS | {"div"}
        )
        node.dropped |= (node.furniture or node.is_menu) and not _wraps_article(
            node, total_chars
        )
        nodes[node.parent].holds_menu |= node.is_menu or node.holds_menu
        if not node.dropped:
            _accumulate_child_counts(nodes[node.parent], node)
    page_link_ratio = nodes[0].link_chars / max(nodes[0].chars, 1)
    for index, node in enumerate(nodes):
        node.dropped |= nodes[node.parent].dropped
        if node.chars and not node.dropped:
            node.density = composite_density(
                node.chars, node.tags, node.link_chars, node.links, page_link_ratio
            )
            nodes[node.parent].density_sum += node.density if index else 0


def _wraps_article(node: _Node, total_chars: int) -> bool:
    """Return whether apparent boilerplate actually wraps the article. Some sites put the whole page in a form."""
    is_page_wrapper = (
        node.headlined
        and node.tag != "header"
        or node.holds_menu
        and node.tag == "form"
    )
    return node.holds_main or is_page_wrapper and 2 * node.chars > total_chars


def _accumulate_child_counts(parent: _Node, child: _Node) -> None:
    parent.tags += child.tags + bool(child.tag)
    parent.links += child.links + (child.tag == "a")
    parent.headlined |= child.headlined
    parent.holds_main |= child.holds_main
    parent.paragraphs += child.tag == "br"
    if not child.chars:
        return
    parent.chars += child.chars
    parent.link_chars += child.link_chars
    parent.headline_chars += child.headline_chars
    if child.tag not in CONTAINER_TAGS:
        parent.own_chars += child.own_chars if child.tag else child.chars
    if child.tag in BLOCK_TAGS:
        parent.blocks += child.blocks
        parent.paragraphs += child.blocks == 1 and child.tag not in HEADING_TAGS
    elif not parent.has_inline_text:
        parent.has_inline_text = True
        parent.blocks += 1


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, penalized by the fraction of both that are links. Zero counts are treated as 1."""
    plain_chars, tags, link_chars, links = (
        max(count, 1) for count in (chars - link_chars, tags, link_chars, links)
    )
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / links, base)


def _select_content_roots(nodes: list[_Node]) -> set[int]:
    """Return the root indices of the content subtrees.

    The core is the candidate with the largest density sum, and the threshold is the minimum density on its path to
    the body. Each node reachable through nodes at or above the threshold contributes the best candidate in its
    subtree, unless that scores far below the core: on link-heavy pages, the threshold is too low to filter out
    isolated lines. The core's enclosing article element is also included, falling back to its headline.
    """
    best = [(0.0, index) for index in range(len(nodes))]
    lead = _find_lead(nodes)
    scope = _find_content_scope(nodes, lead)
    for index in _find_candidates(nodes, scope, lead):
        best[index] = (nodes[index].density_sum, index)
    for index in range(len(nodes) - 1, 0, -1):
        best[nodes[index].parent] = max(best[nodes[index].parent], best[index])
    max_density_sum, core = best[0]
    if not max_density_sum:
        return {scope}
    path = _path_to_body(nodes, core)
    threshold = min(nodes[index].density for index in path)
    reachable = {0}
    for index, node in enumerate(nodes):
        if node.parent in reachable and node.density >= threshold:
            reachable.add(index)
    articles = [index for index in path if nodes[index].tag == "article"]
    first_menu = _find_first_menu(nodes, scope)
    headlines = [
        index
        for index in _find_nodes_with_text(nodes, "h1")
        if first_menu < index < nodes[core].end
    ]
    roots = {
        best[index][1]
        for index in reachable
        if best[index][0] >= MIN_CORE_FRACTION * max_density_sum
    }
    return roots | set([scope] if scope in articles else articles[:1] or headlines[-1:])


def _find_lead(nodes: list[_Node]) -> int:
    """Return the index of the container where the article starts, or 0 if it cannot be determined.

    Each headline's candidate is its innermost container that is an article or also contains other text. The one with
    the largest density sum is selected. Without a headline, fall back to the page's only article or only ``h2``.
    """
    candidates, covered = [], set()
    for index in range(len(nodes) - 1, -1, -1):
        node = nodes[index]
        if (
            index not in covered
            and node.headlined
            and not node.dropped
            and node.tag in CONTAINER_TAGS
        ):
            if node.tag == "article" or node.chars > node.headline_chars:
                candidates.append(index)
                covered.add(index)
        if index in covered:
            covered.add(node.parent)
    if candidates:
        return max(candidates, key=lambda index: nodes[index].density_sum)
    for matches in (
        _find_nodes_with_text(nodes, "article"),
        [nodes[index].parent for index in _find_nodes_with_text(nodes, "h2")],
    ):
        if (
            len(matches) == 1
            and nodes[matches[0]].tag in CONTAINER_TAGS
            and nodes[matches[0]].paragraphs
        ):
            return matches[0]
    return 0


def _find_content_scope(nodes: list[_Node], lead: int) -> int:
    """Return the index of the element to search for content: the lead's article, the main element or the body."""
    articles = [
        index for index in _path_to_body(nodes, lead) if nodes[index].tag == "article"
    ]
    main_elements = [
        index for index, node in enumerate(nodes) if node.is_main and node.density
    ]
    return (articles or main_elements or [0])[0]


def _find_candidates(nodes: list[_Node], scope: int, lead: int) -> list[int]:
    """Return the indices of candidate content containers within the scope.

    All containers in the lead qualify. Others need running text, which excludes notices and user comment lists. A
    container with both the site menu and the lead is a page wrapper, so its short children do not count as paragraphs.
    """
    containers = [
        index
        for index in range(scope, nodes[scope].end)
        if nodes[index].tag in CONTAINER_TAGS
    ]
    if not scope <= lead < nodes[scope].end:
        return containers
    first_menu = _find_first_menu(nodes, lead)
    page_wrappers = {
        index for index in _path_to_body(nodes, lead) if index < first_menu
    }

    def has_running_text(index: int) -> bool:
        node = nodes[index]
        if index < lead < node.end:
            return (
                2 * node.own_chars > node.chars
                or node.paragraphs > 1
                and index not in page_wrappers
            )
        char_threshold = 0 if scope or node.tag == "section" else nodes[lead].chars
        if node.parent in page_wrappers:
            char_threshold = max(char_threshold, MAX_NOTICE_CHARS)
        return (
            node.paragraphs > 1
            or node.own_chars > char_threshold
            and not (node.has_inline_text and node.blocks > 1)
        )

    return [
        index
        for index in containers
        if lead <= index < nodes[lead].end or has_running_text(index)
    ]


def _find_first_menu(nodes: list[_Node], end: int) -> int:
    return next((index for index in range(end) if nodes[index].is_menu), 0)


def _find_nodes_with_text(nodes: list[_Node], tag: str) -> list[int]:
    return [
        index for index, node in enumerate(nodes) if node.tag == tag and node.density
    ]


def _path_to_body(nodes: list[_Node], index: int) -> list[int]:
    path = [index]
    while path[-1]:
        path.append(nodes[path[-1]].parent)
    return path
