"""Parse a web page into text blocks and the scored containers that hold them.

Boilerplate is detected from the page alone and removed: by tag, role, class or id, or because the element is hidden
or is a link list. An ambiguous name or a link list only flags the element as ambiguous, so the caller can choose to
keep it. Names inside code listings are ignored. Any input produces an outline, in linear time and memory.
"""

import html
import re
import zlib
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _CONTAINER_TAGS.union(
    _HEADING_TAGS,
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer header hgroup".split(),
    "hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split(),
)
_NON_NESTING_TAGS = frozenset(
    "area base br col embed head hr html img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav object select svg template".split()
)

# Keywords in classes, ids and roles that indicate boilerplate, article content, or just a state.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disqus foot footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related replies reply share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that could also be an article's topic, followed by keywords that only describe layout.
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner comment complementary consent cookie cookies copyright foot gdpr menu modal navigation
    notice recommended related replies reply share sharing side social sponsor""".split()
)
_LAYOUT_WORDS = _BOILERPLATE_WORDS.union(
    """area article articles bar block body bottom box btn button buttons col column container content entry form icon
    icons inner item items left link links list main media page panel post posts right section site stories story text
    top wrap wrapper""".split()
)
_STORY_WORDS = frozenset("article entry post story".split())
_ARTICLE_WORDS = _STORY_WORDS | {"content", "main"}
_STATE_WORDS = frozenset(
    "active category enabled free has is no not open tag with without".split()
)

_MAX_PATH_SEGMENTS = 8
_MAX_SEGMENT_LENGTH = 80
_MIN_MENU_LINKS = 3
_MENU_LINK_DENSITY = 0.75

Container = tuple[str, int, int, float]
AmbiguousElement = tuple[str, bool]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    path: tuple[str, ...] = ()
    block: "_Element | None" = None
    is_clutter: bool = False
    is_header: bool = False
    is_named_article: bool = False
    in_article: bool = False
    in_story: bool = False
    in_link: bool = False
    in_code: bool = False
    is_doubtful: bool = False
    is_link_list: bool = False
    clutter_name: str = ""
    has_headline: bool = False
    bare_children: int = 0
    links: int = 0
    link_chars: int = 0
    chars: int = 0
    mass: float = 0.0
    start: int = 0
    end: int = 0


_TextRun = tuple[int, _Element, str]


def build_outline(
    page: str, keep_signatures: Collection[str] = ()
) -> tuple[list[str], list[Container]]:
    """Return the page's text blocks in order, and each container's path, block range and score.

    Ambiguous elements are dropped unless their signature is in `keep_signatures`.
    """
    return build_outline_with_ambiguities(page, keep_signatures)[:2]


def build_outline_with_ambiguities(
    page: str, keep_signatures: Collection[str] = ()
) -> tuple[list[str], list[Container], list[AmbiguousElement]]:
    """Like `build_outline`, but also return each ambiguous element's signature and whether it is likely boilerplate.

    That flag is based on this page alone.
    """
    elements, runs = _parse(page)
    _mark_boilerplate(elements, runs)
    ambiguities = _resolve_ambiguous_elements(elements, runs, keep_signatures)
    for element in _with_descendants(
        elements, {el for el in elements if el.is_clutter}
    ):
        element.is_clutter = True
    texts_by_block: dict[int, list[str]] = {}
    for block_id, element, text in runs:
        if not element.is_clutter and (
            block_id in texts_by_block or not text.isspace()
        ):
            texts_by_block.setdefault(block_id, []).append(text)
            element.mass += 0 if element.in_link else len(text.strip())
            _extend_range(element, len(texts_by_block) - 1, len(texts_by_block))
    for element in reversed(elements[1:]):
        if element.end:
            parent = element.parent
            is_container = element.tag in _CONTAINER_TAGS
            parent.mass += (
                element.mass / 2
                if is_container and not parent.in_article
                else element.mass
            )
            if not is_container or element.end - element.start == 1:
                parent.has_headline |= element.has_headline or element.tag == "h1"
            _extend_range(parent, element.start, element.end)
    containers = [
        element
        for element in elements
        if element.tag in _CONTAINER_TAGS and not element.is_clutter
    ]
    blocks = [" ".join("".join(texts).split()) for texts in texts_by_block.values()]
    return (
        blocks,
        [
            (">".join(el.path), el.start, el.end, _score_container(el))
            for el in containers
        ],
        ambiguities,
    )


def _score_container(container: _Element) -> float:
    """Score by non-link text length, halved for each intermediate container and boosted for each article signal."""
    if container.tag == "body":
        return container.mass
    article_boost = (
        4 if container.tag == "article" else 1.5 if container.is_named_article else 1
    )
    return container.mass * article_boost * (2.5 if container.has_headline else 1)


def _extend_range(element: _Element, start: int, end: int) -> None:
    element.start, element.end = (
        min(element.start, start) if element.end else start
    ), max(element.end, end)


def _parse(page: str) -> tuple[list[_Element], list[_TextRun]]:
    """Return all elements in document order, and each text run with its block id and element."""
    current = root = _Element("body", None, ("body",))
    root.block = root
    elements, runs, open_tags, block_id = [root], [], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while closed_tag != tag:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1

    parts = [
        *_MARKUP_PATTERN.split(page.removeprefix("\N{BYTE ORDER MARK}")),
        None,
        None,
        None,
        None,
    ]
    for text, _, is_closing, tag, attributes in zip(*[iter(parts)] * 5):
        if text := _decode_entities(text):
            runs.append((block_id, current, text))
        if not tag or (tag := tag.lower()) == "body":
            continue
        block_id += tag in _BLOCK_TAGS or tag == "br"
        if is_closing:
            if open_tags[tag]:
                close_tag(tag)
            continue
        while tag in _BLOCK_TAGS and (
            current.block.tag == "p"
            or current.block.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            close_tag(current.block.tag)
        if tag not in _NON_NESTING_TAGS and (
            tag in _BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            current = _create_element(tag, attributes, current)
            elements.append(current)
            open_tags[tag] += 1
    return elements, runs


def _decode_entities(text: str) -> str:
    """Decode character references. Long numeric ones are truncated, as Python rejects ints with thousands of digits."""
    return (
        html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _create_element(tag: str, attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag,
        parent,
        parent.path,
        parent.block,
        tag in _BOILERPLATE_TAGS,
        tag == "header",
        tag == "main",
    )
    element.in_link, element.in_article = (
        parent.in_link or tag == "a",
        parent.in_article or tag == "article",
    )
    element.in_story = parent.in_story or tag in ("article", "main")
    element.in_code = parent.in_code or tag in ("pre", "code")
    names = _read_attributes(element, attributes) if attributes else []
    if tag in _BLOCK_TAGS:
        element.block = element
    if tag in _CONTAINER_TAGS:
        segment = ".".join([tag, *names])[:_MAX_SEGMENT_LENGTH]
        if segment in ("div", "td"):
            parent.bare_children += 1
            segment = f"{tag}[{parent.bare_children}]"
        element.path = (*parent.path[1 - _MAX_PATH_SEGMENTS :], segment)
    return element


def _read_attributes(element: _Element, attributes: str) -> list[str]:
    """Set the element's flags from its attributes, and return its names with digits and state names removed."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    names = [
        [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        for name in raw_names
    ]
    names = [parts for parts in names if parts and _STATE_WORDS.isdisjoint(parts)]
    words = {part for parts in names for part in parts}
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    # A heading's id is generated from its text and its class often contains "header", so neither implies boilerplate.
    keywords = (
        (words - {"header"} if "class" in values else set())
        if element.tag in _HEADING_TAGS
        else words
    )
    signals = set() if element.in_code else _BOILERPLATE_WORDS & keywords
    element.is_clutter |= bool(
        is_hidden
        or signals - _AMBIGUOUS_WORDS
        or values.get("role", "").lower() in signals
    )
    if signals and not element.is_clutter:
        element.is_clutter = element.is_doubtful = True
        layout_names = (
            parts
            for parts in names
            if signals.intersection(parts) and _LAYOUT_WORDS.issuperset(parts)
        )
        element.clutter_name = "-".join(min(layout_names, default=()))
    element.is_header |= "header" in words
    element.is_named_article |= bool(_ARTICLE_WORDS & words)
    element.in_story |= bool(_STORY_WORDS & words)
    return sorted({"-".join(parts) for parts in names})


def _mark_boilerplate(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Flag link lists as boilerplate, and clear the flag on elements that wrap the article."""
    for _, element, text in runs:
        element.chars += len(text.strip())
    title_ancestors, article_ancestors = set(), set()
    for element in reversed(elements[1:]):
        parent = element.parent
        if element.tag == "a":
            element.links, element.link_chars = 1, element.chars
        if element.tag == "h1" or element in title_ancestors:
            title_ancestors.add(parent)
        is_article = (
            element.tag == "article" or element.is_named_article
        ) and element in title_ancestors
        wraps_article = (
            element in article_ancestors
            or element.tag == "form"
            and element in title_ancestors
        )
        if (
            element.tag == "main"
            or wraps_article
            or is_article
            and not element.is_clutter
        ):
            element.is_clutter = element.is_doubtful = False
            article_ancestors.add(parent)
        elif (
            element.links >= _MIN_MENU_LINKS
            and element.link_chars > _MENU_LINK_DENSITY * element.chars
        ):
            element.is_link_list = element.block.tag != "p" and not element.in_code
            element.is_doubtful |= element.is_link_list and not element.is_clutter
            element.is_clutter |= element.is_link_list
        if not element.is_clutter:
            parent.links += element.links
            parent.link_chars += element.link_chars
            parent.chars += element.chars


def _resolve_ambiguous_elements(
    elements: list[_Element], runs: list[_TextRun], keep_signatures: Collection[str]
) -> list[AmbiguousElement]:
    """Unflag the elements in `keep_signatures`, and return all ambiguous elements outside definite boilerplate.

    A signature identifies an element across pages. An element with a boilerplate-only name, like `related-posts`, is
    identified by its path. Any other, like `side-effects`, may legitimately appear on every page, so it is identified
    by a checksum of its text.
    """
    ambiguous = {el for el in elements if el.is_doubtful}
    if ambiguous:
        ambiguous -= _with_descendants(
            elements, {el for el in elements if el.is_clutter} - ambiguous
        )
    if not ambiguous:
        return []
    digests, ambiguities = Counter(), set()
    for _, element, text in runs:
        digests[element] += zlib.crc32("".join(text.split()).encode(errors="replace"))
    for element in reversed(elements[1:]):
        digests[element.parent] += digests[element]
    for element in ambiguous:
        signature = (
            ">".join([*element.parent.path, element.clutter_name])
            if element.clutter_name
            else str(digests[element])
        )
        element.is_clutter = signature not in keep_signatures
        ambiguities.add((signature, bool(element.clutter_name) or element.is_link_list))
    return sorted(ambiguities)


def _with_descendants(
    elements: list[_Element], boilerplate: set[_Element]
) -> set[_Element]:
    """Return the `boilerplate` elements and their descendants, except for an article's own title."""
    expanded = set(boilerplate)
    for element in elements[1:]:
        parent = element.parent
        is_title = element.tag in _HEADING_TAGS and parent.is_header and parent.in_story
        if (parent.parent if is_title else parent) in expanded:
            expanded.add(element)
    return expanded
