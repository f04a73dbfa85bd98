"""Wrapper induction: learn union-free regular expressions that describe a host's pages.

As in Crescenzi, Mecca and Merialdo, "Towards Automatic Data Extraction from Large Web Sites"
(2001), a wrapper is initialised from one page and generalised by aligning it with each subsequent
page. Text nodes that differ become slots. A tag expected later makes the skipped terms optional,
an unknown tag is inserted as optional, and a tag from earlier in the wrapper turns the span since
that tag into a repeating group.

Labels are unique among siblings, so alignment needs no backtracking, and two wrappers align the
same way as a wrapper and a page. Subsets of a host's pages can therefore be learned independently
and merged.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field, replace

from tallyhouse.llm.html_tokens import TEXT, Node


@dataclass(slots=True, eq=False)
class Term:
    """An element or text node of a wrapper, with statistics from the aligned pages.

    Siblings with the same non-zero ``group`` repeat together. ``pages`` counts the pages containing
    the term and ``seen`` counts its occurrences. ``literal`` is the checksum of its text if that is
    constant across occurrences.
    """

    label: str
    children: list[Term] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    group: int = 0
    pages: int = 0
    seen: int = 0
    chars: int = 0
    link_chars: int = 0
    literal: int | None = None

    def walk(self) -> Iterator[Term]:
        yield self
        for child in self.children:
            yield from child.walk()

    def to_bytes(self) -> bytes:
        """Serialise to JSON, compressed because a wrapper is sent with every page it applies to."""
        return zlib.compress(json.dumps(asdict(self)).encode())

    @staticmethod
    def from_bytes(content: bytes) -> Term:
        return json.loads(
            zlib.decompress(content), object_hook=lambda fields: Term(**fields)
        )


class Wrapper:
    """A wrapper built incrementally from pages or other wrappers."""

    def __init__(self):
        self.root = Term("html")
        self.size = 0

    def add_page(self, page: Node) -> None:
        visited: set[Term] = set()
        self._add_node(self.root, page, visited)
        for term in visited:
            term.pages += 1

    def add_wrapper(self, other: Term) -> None:
        self._add_term(self.root, other)

    def _add_node(self, term: Term, node: Node, visited: set[Term]) -> None:
        visited.add(term)
        if node.label != TEXT:
            for matched_term, child in self._align(term, node.children):
                self._add_node(matched_term, child, visited)
        _update_term_stats(
            term, 1, len(node.text), node.link_chars, zlib.crc32(node.text.encode())
        )

    def _add_term(self, term: Term, other: Term) -> None:
        group_indices: dict[int, list[int]] = {}
        for matched_term, child in self._align(term, other.children):
            self._add_term(matched_term, child)
            matched_term.optional |= child.optional
            matched_term.repeated |= child.repeated
            if child.group:
                group_indices.setdefault(child.group, []).append(
                    term.children.index(matched_term)
                )
        for indices in group_indices.values():
            _mark_repeating_group(term.children, min(indices), max(indices))
        term.pages += other.pages
        _update_term_stats(
            term, other.seen, other.chars, other.link_chars, other.literal
        )

    def _align[Token: (Node, Term)](
        self, parent: Term, tokens: list[Token]
    ) -> list[tuple[Term, Token]]:
        """Pair each token with a child of ``parent``, generalising the children on a mismatch."""
        terms, pairs, cursor = parent.children, [], 0
        labels = [term.label for term in terms]
        known_labels = set(labels)
        for token in tokens:
            if cursor < len(terms) and labels[cursor] == token.label:
                index = cursor
            elif token.label in known_labels:
                index = labels.index(token.label)
                for skipped in terms[cursor:index]:
                    skipped.optional = True
                if index < cursor:
                    _mark_repeating_group(terms, index, cursor - 1)
            else:
                index = cursor
                terms.insert(
                    index,
                    _create_inserted_term(terms, index, token.label, parent.seen > 0),
                )
                labels.insert(index, token.label)
                known_labels.add(token.label)
                self.size += 1
            pairs.append((terms[index], token))
            cursor = index + 1
        for missing in terms[cursor:]:
            missing.optional = True
        return pairs


def _create_inserted_term(
    terms: list[Term], index: int, label: str, optional: bool
) -> Term:
    inside_group = (
        0 < index < len(terms) and terms[index - 1].group == terms[index].group
    )
    group = terms[index].group if inside_group else 0
    return Term(label, optional=optional or bool(group), group=group)


def _mark_repeating_group(terms: list[Term], first: int, last: int) -> None:
    """Mark terms ``first`` to ``last`` (inclusive) as repeating, merging any overlapping groups."""
    if first == last:
        terms[first].repeated = True
        return
    overlapping_groups = {term.group for term in terms[first : last + 1]} - {0}
    indices = [
        first,
        last,
        *(
            index
            for index, term in enumerate(terms)
            if term.group in overlapping_groups
        ),
    ]
    group_id = max(term.group for term in terms) + 1
    for index in range(min(indices), max(indices) + 1):
        # A term stays required only if it is in the new range and in every overlapping group.
        term = terms[index]
        term.optional |= not first <= index <= last or bool(
            overlapping_groups - {term.group}
        )
        term.group = group_id


def _update_term_stats(
    term: Term, occurrences: int, chars: int, link_chars: int, literal: int | None
) -> None:
    term.literal = literal if not term.seen or term.literal == literal else None
    term.seen += occurrences
    term.chars += chars
    term.link_chars += link_chars


def merge_missing_subtrees(base: Term, other: Term) -> Term:
    """Return a copy of ``base`` plus missing subtrees from ``other``, keeping existing counts."""
    children = {child.label: child for child in base.children}
    for child in other.children:
        existing = children.get(child.label)
        children[child.label] = (
            merge_missing_subtrees(existing, child) if existing else child
        )
    return replace(base, children=list(children.values()))


def expression(term: Term) -> str:
    """Render a wrapper as a regex over tags, with ``#text`` for slots and ``#same`` for literals."""
    if term.label == TEXT:
        return TEXT if term.literal is None else "#same"
    parts, group = [f"<{term.label}>"], 0
    for child in term.children:
        if child.group != group:
            parts.append(")+" * bool(group) + "(" * bool(child.group))
            group = child.group
        quantifier = ["", "?", "+", "*"][child.optional + 2 * child.repeated]
        parts.append(
            f"({expression(child)}){quantifier}" if quantifier else expression(child)
        )
    return "".join([*parts, ")+" * bool(group), "</>"])
