"""Parse HTML, including malformed markup, into a well-nested tree of block and text nodes."""

from __future__ import annotations

import functools
import html
import re
from collections.abc import Callable
from dataclasses import dataclass, field

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block. All others are treated as inline.
_BLOCKS = HEADINGS | frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup legend li main menu nav ol p pre section select"
    " summary table td th tr ul".split()
)
# Elements whose content is never rendered as text.
_NON_RENDERED_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes, matching browser behaviour.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Generic containers whose purpose can only be inferred from their content.
_CONTAINER_TAGS = frozenset("center div ol section table td tr ul".split())
# Elements nested deeper than this still separate blocks, but are flattened into siblings.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)|</?\Z""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True, eq=False)
class Node:
    """A ``TEXT`` node, or a block element labelled ``tag.name.name`` from its id, role and classes.

    A container with a headline gets the suffix ``:headline``. An unnamed container gets ``:links``,
    ``:boxes`` or ``:blocks``, so that an unnamed menu and an unnamed article are different tokens.
    """

    label: str
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_page(page: str, relabel: Callable[[str], str] = str) -> Node:
    """Parse a page into a tree of blocks, decoding character references and collapsing whitespace.

    ``relabel`` can rewrite each ``tag.name.name`` label before containers are classified by content.
    """
    root = Node("html")
    tag_stack, node_stack, open_counts = ["html"], [root], dict.fromkeys(_BLOCKS, 0)
    fragments, link_chars, in_link, position = [], 0, False, 0

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(fragments).split()):
            node_stack[-1].children.append(
                Node(TEXT, text=text, link_chars=min(link_chars, len(text)))
            )
        fragments.clear()
        link_chars = 0

    def close_element() -> str:
        node_stack.pop()
        open_counts[tag_stack[-1]] -= 1
        return tag_stack.pop()

    while position < len(page):
        markup = _MARKUP.search(page, position)
        if fragment := page[position : markup.start() if markup else None]:
            fragments.append(_safe_unescape(fragment))
            link_chars += len(fragments[-1]) * in_link
        if not markup:
            break
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag in ("br", "hr"):
            flush_text()
        elif tag in _NON_RENDERED_TAGS and not closing and not attributes.endswith("/"):
            end_tag = _end_tag_pattern(tag).search(page, position)
            position = end_tag.start() if end_tag else len(page)
        elif tag in _BLOCKS:
            flush_text()
            if closing:
                while open_counts[tag] and close_element() != tag:
                    pass
                in_link = False
                continue
            while (
                tag_stack[-1] == "p"
                or tag_stack[-1] in HEADINGS
                or tag_stack[-1] in _IMPLIED_ENDS.get(tag, ())
            ):
                close_element()
            node = Node(relabel(_build_label(tag, attributes)) if attributes else tag)
            node_stack[min(len(node_stack), _MAX_DEPTH) - 1].children.append(node)
            tag_stack.append(tag)
            node_stack.append(node)
            open_counts[tag] += 1
    flush_text()
    _label_containers(root)
    return root


def page_names(page: str) -> set[str]:
    """Return the names in the labels ``parse_page`` would produce, without processing any text."""
    labels, position = set(), 0
    while markup := _MARKUP.search(page, position):
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        if closing:
            continue
        tag = tag.lower()
        if tag in _NON_RENDERED_TAGS and not attributes.endswith("/"):
            end_tag = _end_tag_pattern(tag).search(page, position)
            position = end_tag.start() if end_tag else len(page)
        elif attributes and tag in _BLOCKS:
            labels.add(_build_label(tag, attributes))
    return {name for label in labels for name in split_label(label)[1]}


def split_label(label: str) -> tuple[str, list[str]]:
    """Split a label into its tag and names."""
    tag, *names = label.partition(":")[0].split(".")
    return tag, names


def _label_containers(node: Node) -> tuple[int, int, bool]:
    """Recursively add content-based suffixes to container labels, in place.

    Return the node's character count, link character count and whether it contains a headline.
    """
    if node.label == TEXT:
        return len(node.text), node.link_chars, False
    tag, _, names = node.label.partition(".")
    has_only_containers = all(
        child.label.partition(".")[0] in ("div", "section") for child in node.children
    )
    chars = 0
    link_chars = 0
    has_headline = tag == "h1"
    for child_chars, child_link_chars, child_has_headline in map(
        _label_containers, node.children
    ):
        chars += child_chars
        link_chars += child_link_chars
        has_headline |= child_has_headline
    if tag in _CONTAINER_TAGS and has_headline:
        node.label += ":headline"
    elif tag in _CONTAINER_TAGS and not names and 2 * link_chars > chars:
        node.label += ":links"
    elif node.label in ("div", "td") and any(
        child.label != TEXT for child in node.children
    ):
        node.label += ":boxes" if has_only_containers else ":blocks"
    return chars, link_chars, has_headline


def _safe_unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Raised for numeric references with thousands of digits, which are not valid code points.
        return html.unescape(
            re.sub(r"&#[0-9]{100,};?", "\N{REPLACEMENT CHARACTER}", text)
        )


@functools.cache
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}(?![^\s/>])", re.IGNORECASE)


@functools.lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build a ``tag.name.name`` label, stripping page-specific numeric suffixes as in ``post-17``."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(values.get(key, "") for key in ("id", "role", "class"))
    names = re.sub(r"(?<=[a-z])(?=[A-Z][a-z])", "-", raw_names).lower().split()
    names = [re.sub(r"[-_]\d+$|\d{3,}$|[^\w-]", "", name) for name in names]
    if "hidden" in values or "display:none" in values.get("style", "").lower().replace(
        " ", ""
    ):
        names.append("hidden")
    return ".".join([tag, *sorted(set(names) - {""})])
