"""Tokenize HTML into tags and text runs annotated with their structural context. Tolerates malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements whose content is never article text, and is not searched for tags.
_RAW_TEXT_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|xmp"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_RE = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?|<({_RAW_TEXT_TAGS_PATTERN})(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Eight digits already exceed the Unicode range, and Python rejects integer strings with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*", re.ASCII)

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set("html body main article section div center td form".split())
_BLOCK_TAGS = {*HEADING_TAGS, *_CONTAINER_TAGS} | set(
    """address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer header hgroup hr
    li menu nav ol p pre summary table tbody tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

# Boilerplate is detected by tag name or by a keyword in the element's class, id or role.
_BOILERPLATE_TAGS = set(
    "nav aside header footer form menu dialog button select svg object audio video canvas".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo recommended related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)


class Token(NamedTuple):
    """A tag or text run that contributes ``count`` occurrences of the model feature ``feature``."""

    feature: tuple[str, str]
    count: int
    text: str
    breaks: bool
    in_focus: bool


class Page(NamedTuple):
    """The tokens of a page, and whether its markup explicitly identifies the article."""

    tokens: list[Token]
    marked: bool


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    role: str
    parent: "_Element | None"
    attributes: str = ""
    words: int = 0
    words_within: int = 0
    weight: float = 0
    holds_main: bool = False
    holds_title: bool = False
    holds_headline: bool = False
    kind: str = "word"
    in_focus: bool = False
    article: "_Element | None" = None
    container: "_Element | None" = None


@lru_cache(maxsize=1024)
def _infer_role_from_names(names: str) -> str:
    """Infer a role from class or id keywords, ignoring names like ``has-sidebar`` that describe something else."""
    filtered_names = re.sub(r"(?<![\w-])(?:has|with|no|tag|category)[-_]\S*", "", names)
    words = {
        word.lower()
        for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", filtered_names)
    }
    return (
        "named furniture"
        if words & _BOILERPLATE_KEYWORDS
        else "header" if "header" in words else ""
    )


def _infer_role(tag: str, attributes: str) -> str:
    """Return ``furniture`` or ``named furniture`` for boilerplate, else ``header``, ``article``, ``main`` or ``""``."""
    if tag == "header":
        return tag
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if attributes and tag not in ("html", "body", "main"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_RE.findall(attributes)
        }
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            return "furniture"
        if attrs.get("itemprop") == "articleBody" or attrs.get("role") in (
            "article",
            "main",
        ):
            return "main" if attrs.get("role") == "main" else "article"
        if role := _infer_role_from_names(
            " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        ):
            return "" if tag in HEADING_TAGS and role == "header" else role
    return tag if tag in ("article", "main") else ""


def _decode_char_refs(text: str) -> str:
    return unescape(_LONG_CHAR_REF_RE.sub(r"&#\1", text) if "&#" in text else text)


def _parse_html(html: str) -> tuple[list[tuple[_Element, str, str]], list[_Element]]:
    """Return an (element, tag name, text) event per tag and text run, and all elements with parents first."""
    elements = [_Element("html", "", None)]
    events = []
    stack = elements[:]
    block_depths = []
    n_open = Counter()
    offset = 0

    def close_from(depth: int) -> None:
        while len(stack) > depth:
            n_open[stack.pop().name] -= 1
        while block_depths and block_depths[-1] >= depth:
            block_depths.pop()

    for match in _MARKUP_RE.finditer(html):
        if match.start() > offset:
            events.append(
                (stack[-1], "", _decode_char_refs(html[offset : match.start()]))
            )
        offset = match.end()
        _, closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            while n_open[tag] and stack[-1].name != tag:
                close_from(len(stack) - 1)
            events.append((stack[-1], tag, ""))
            close_from(len(stack) - bool(n_open[tag]))
            continue
        if tag in _BLOCK_TAGS and tag != "br":
            tags_to_close = {"p", *_IMPLICITLY_CLOSED_BY.get(tag, ())}
            while block_depths and stack[block_depths[-1]].name in tags_to_close:
                close_from(block_depths[-1])
        elements.append(
            _Element(tag, _infer_role(tag, attributes), stack[-1], attributes)
        )
        events.append((elements[-1], tag, ""))
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            if tag in _BLOCK_TAGS:
                block_depths.append(len(stack))
            stack.append(elements[-1])
            n_open[tag] += 1
    if offset < len(html):
        events.append((stack[-1], "", _decode_char_refs(html[offset:])))
    return events, elements


def _compute_subtree_stats(elements: list[_Element]) -> None:
    """Propagate word counts and main, title and headline flags from each element to its ancestors."""
    for element in reversed(elements):
        element.words_within += element.words
        if parent := element.parent:
            parent.words_within += element.words_within
            parent.holds_main |= element.holds_main or element.role == "main"
            parent.holds_title |= element.holds_title or element.name == "h1"
            parent.holds_headline |= element.holds_headline or element.name in (
                "h1",
                "h2",
            )


def _classify_elements(elements: list[_Element]) -> None:
    """Set each element's text ``kind``, enclosing article and nearest container.

    An element that looks like boilerplate is treated as a page wrapper if it contains the main element, or the
    title and most of the words. Headers are boilerplate, except for their headings when they are inside an
    article or the main element.
    """
    root, content_elements = elements[0], set()
    root.container = root
    for element in elements[1:]:
        parent, kind = element.parent, element.parent.kind
        wraps_page = (
            element.holds_main
            or element.holds_title
            and 2 * element.words_within > root.words_within
        )
        is_comment = (
            element.name == "article"
            and parent.article is not None
            and parent.article.name == "article"
        )
        if parent in content_elements or element.role in ("article", "main"):
            content_elements.add(element)
        if (
            kind == "furniture"
            or (element.role in ("furniture", "named furniture") or is_comment)
            and not wraps_page
        ):
            kind = "furniture"
        elif element.role == "header" and not wraps_page:
            kind = "header" if element in content_elements else "furniture"
        elif element.name in HEADING_TAGS and kind != "link":
            kind = "heading"
        elif element.name == "a" and kind != "header":
            kind = "link"
        element.kind = kind
        element.article = parent.article or (
            element if element.role == "article" else None
        )
        element.container = (
            element if element.name in _CONTAINER_TAGS else parent.container
        )


def _find_misclassified_article(elements: list[_Element]) -> list[_Element]:
    """Return an article misclassified as boilerplate followed by its ancestors, or an empty list.

    This covers articles excluded only by names like ``content-sidebar-wrap``. The page must have no article or
    title outside boilerplate, and the candidate needs a headline and more words than all non-boilerplate text.
    """
    content_elements = [element for element in elements if element.kind != "furniture"]
    if any(
        element.role == "article" or element.name == "h1"
        for element in content_elements
    ):
        return []
    articles = (
        element
        for element in elements
        if element.name == "article" and element.holds_headline
    )
    article = max(articles, key=lambda element: element.words_within, default=None)
    if article is None or article.words_within <= sum(
        element.words for element in content_elements
    ):
        return []
    path_to_root = [article]
    while path_to_root[-1].parent:
        path_to_root.append(path_to_root[-1].parent)
    return (
        []
        if any(element.role == "furniture" for element in path_to_root)
        else path_to_root
    )


def _is_continuation(element: _Element, other: _Element) -> bool:
    """Return whether two elements are sibling sections, or siblings with the same tag and non-empty attributes."""
    is_similar = (
        element.name == "section" or element.attributes == other.attributes != ""
    )
    return element.parent is other.parent and element.name == other.name and is_similar


def _locate_main_content(elements: list[_Element]) -> tuple[set[_Element], bool]:
    """Return the likely main content elements, and whether the markup identifies them explicitly.

    Prefer the marked article with the most words. Otherwise, use the container with the most prose in it and
    its child containers, plus the siblings that continue it. Prose in a title's container is weighted higher.
    """
    prose = [
        element
        for element in elements
        if element.words and element.kind in ("word", "heading")
    ]
    for element in prose:
        if element.article:
            element.article.weight += element.words
    article = max(elements, key=lambda element: element.weight)
    # A short article element without a title is treated as a teaser for another page.
    if article.weight and (
        article.holds_title
        or 3 * article.weight > sum(element.words for element in prose)
    ):
        return {article}, True
    weights = Counter({elements[0]: 0})
    title_containers = {
        element.container for element in elements if element.name == "h1"
    }
    for element in prose:
        weights[element.container] += (
            6 if element.container in title_containers else 2
        ) * element.words
        if element.container.parent:
            weights[element.container.parent.container] += element.words
    best_container = max(weights, key=weights.get)
    return {
        element
        for element in weights
        if element is best_container or _is_continuation(element, best_container)
    }, False


def tokenize(html: str) -> Page:
    """Tokenize a page, decoding character references and dropping boilerplate text while keeping its tags.

    Each feature is a (zone, kind) pair. The zone encodes whether the token is in the main content, and whether
    the markup identifies that content explicitly. The kind is ``word``, ``heading``, ``link``, ``<furniture>``
    (boilerplate), ``<inline>`` or the tag.
    """
    events, elements = _parse_html(html)
    word_counts = [len(text.split()) for _, _, text in events]
    for (element, _, _), count in zip(events, word_counts):
        element.words += count
    _compute_subtree_stats(elements)
    _classify_elements(elements)
    if path_to_root := _find_misclassified_article(elements):
        for element in path_to_root:
            element.role = "article" if element is path_to_root[0] else ""
        _classify_elements(elements)
    main_content, is_marked = _locate_main_content(elements)
    for element in elements:
        element.in_focus = (
            element in main_content
            or element.parent is not None
            and element.parent.in_focus
        )

    zones = ("beside article", "article") if is_marked else ("beside prose", "prose")
    tokens = []
    for (element, tag, text), count in zip(events, word_counts):
        zone = zones[element.in_focus]
        is_boilerplate = element.kind in ("furniture", "header")
        if tag:
            kind = (
                "<furniture>"
                if is_boilerplate
                else f"<{tag}>" if tag in _BLOCK_TAGS or tag == "a" else "<inline>"
            )
            tokens.append(
                Token((zone, kind), 1, "", tag in _BLOCK_TAGS, element.in_focus)
            )
        elif not is_boilerplate:
            tokens.append(
                Token((zone, element.kind), count, text, False, element.in_focus)
            )
    return Page(tokens, is_marked)
