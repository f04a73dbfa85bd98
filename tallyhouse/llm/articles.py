"""Identify the wrapper slots that contain the article and extract their text from a page."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Set
from dataclasses import dataclass

from tallyhouse.llm.html_tokens import HEADINGS, TEXT, Node, parse_page, split_label
from tallyhouse.llm.wrappers import Term, Wrapper, merge_missing_subtrees

# Page layout elements, as opposed to article text markup.
_CONTAINERS = frozenset("article center div form html main section td".split())
# Tags, and keywords in ids, roles and classes, that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog fieldset footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright discussion foot footer"
    " gdpr header hidden login masthead menu modal nav navbar navigation newsletter notice pager"
    " pagination popup promo recommended related replies reply respond search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Boilerplate keywords for elements that can legitimately contain a headline.
_HEADERS = frozenset("banner header masthead topbar".split())
_ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Name prefixes that indicate a state or topic, e.g. "has-sidebar" and "tag-cookies".
_QUALIFIER = re.compile(r"(has|with|no|tag|category)[-_]")
# Text is treated as part of the template once it is identical on this many pages.
_MIN_PAGES_FOR_LITERAL = 3


@dataclass(slots=True)
class _TermProfile:
    """A term's role in the page. Character counts are summed over all aligned pages."""

    term: Term
    tag: str
    children: dict[str, _TermProfile]
    is_frame: bool
    is_marked_article: bool
    has_headline: bool
    chars: int
    link_chars: int
    varying: int
    prose: int
    score: float = 0.0


class ArticleExtractor:
    """Extract article text from pages that share a wrapper.

    Selects the container whose own paragraphs have the most varying, non-link text per page,
    boosting containers with the headline and penalizing repeated records such as comments. Nested
    containers are dropped if their names indicate boilerplate, they consist of links or records, or
    they are identical on every page.
    """

    def __init__(self, wrapper: Term):
        self.names = {
            name for term in wrapper.walk() for name in split_label(term.label)[1]
        }
        self._root = _profile_term(wrapper, trust_literals=True)
        fallback = _profile_term(wrapper, trust_literals=False)
        # If the headline or nearly all text is constant, the pages are duplicates of one article.
        headlines = [
            role
            for role in _iter_content_profiles(self._root)
            if role.tag == "h1" and role.chars
        ]
        same_headline = headlines and not any(role.varying for role in headlines)
        if self._root.varying < (0.5 if same_headline else 0.1) * (
            fallback.chars - fallback.link_chars
        ):
            self._root = fallback
        _score_containers(self._root, 1.0)

    @classmethod
    def of_single_page(cls, page: Node) -> ArticleExtractor:
        return cls(_infer_single_page_wrapper(page))

    def blocks(self, page: Node) -> list[str]:
        """Return the article's text blocks in document order.

        Subtrees missing from the wrapper are scored from this page alone; the rest use the wrapper.
        """
        try:
            paths = list(_iter_candidate_paths(((page, self._root),)))
        except KeyError:
            return ArticleExtractor(
                merge_missing_subtrees(
                    self._root.term, _infer_single_page_wrapper(page)
                )
            ).blocks(page)
        body_path = max(paths, key=lambda path: path[-1][1].score)
        article_path = _expand_to_article_root(body_path)
        texts = list(_iter_article_text(*article_path[-1]))
        if not article_path[-1][1].has_headline:
            headlines = [
                path
                for path in paths[: paths.index(body_path)]
                if path[-1][1].tag == "h1"
            ]
            if headlines and not any(role.is_frame for _, role in headlines[-1]):
                (_, parent), (node, role) = headlines[-1][-2:]
                texts[:0] = (
                    _iter_article_text(node, role)
                    if role.varying and not _is_link_dense(parent)
                    else []
                )
        return texts


_Path = tuple[tuple[Node, _TermProfile], ...]


def parse_with_shared_names(html: str, shared_names: Set[str]) -> Node:
    """Parse a page, dropping names not in ``shared_names`` so that it aligns with other pages.

    Keywords that indicate an element's role are kept, e.g. ``ad`` from ``ad-3fa9``. Page-specific
    heading names usually derive from the heading text, so they are not split into keywords.
    """

    def relabel(label: str) -> str:
        tag, names = split_label(label)
        unshared_names = {name for name in names if name not in shared_names}
        if not unshared_names:
            return label
        words = unshared_names if tag in HEADINGS else _tokenize_names(unshared_names)
        keywords = words & _BOILERPLATE_WORDS | words & _ARTICLE_WORDS
        return ".".join([tag, *sorted(set(names) - unshared_names | keywords)])

    return parse_page(html, relabel)


def _infer_single_page_wrapper(page: Node) -> Term:
    wrapper = Wrapper()
    wrapper.add_page(page)
    return wrapper.root


def _tokenize_names(names: Iterable[str]) -> set[str]:
    relevant_names = [name for name in names if not _QUALIFIER.match(name)]
    return {word for name in relevant_names for word in re.split(r"[\d_-]", name)}


def _profile_term(term: Term, trust_literals: bool) -> _TermProfile:
    children = [_profile_term(child, trust_literals) for child in term.children]
    tag, names = split_label(term.label)
    words = _tokenize_names(names)
    is_literal = term.literal is not None and term.pages >= _MIN_PAGES_FOR_LITERAL
    varying_chars = 0 if trust_literals and is_literal else term.chars
    content = [child for child in children if not child.is_frame]
    paragraphs = filter(_is_paragraph_like, content)
    # Some sites wrap the whole page in a form, or in a container named after everything inside it.
    wraps_page = (
        tag == "form" or tag not in _BOILERPLATE_TAGS
    ) and not words & _HEADERS
    wraps_page &= any(child.has_headline and child.tag != "h1" for child in content)
    return _TermProfile(
        term,
        tag,
        {child.term.label: child for child in children},
        is_frame=(tag in _BOILERPLATE_TAGS or bool(words & _BOILERPLATE_WORDS))
        and not wraps_page,
        is_marked_article=tag in ("article", "main") or bool(words & _ARTICLE_WORDS),
        has_headline=any(
            child.has_headline or tag == "h1" and child.varying for child in children
        ),
        chars=term.chars + sum(child.chars for child in content),
        link_chars=term.link_chars + sum(child.link_chars for child in content),
        varying=varying_chars + sum(child.varying for child in content),
        prose=max(varying_chars - term.link_chars, 0)
        + sum(child.prose for child in paragraphs),
    )


def _is_paragraph_like(role: _TermProfile) -> bool:
    """Check whether an element is part of its parent's prose rather than a separate container."""
    if role.tag not in _CONTAINERS:
        return not _contains_records(role)
    return _is_repeated(role) and (
        role.tag == "section" or set(role.children) == {TEXT}
    )


def _is_repeated(role: _TermProfile) -> bool:
    return role.term.seen > role.term.pages


def _has_varying_h1(role: _TermProfile) -> bool:
    return any(child.tag == "h1" and child.varying for child in role.children.values())


def _is_link_dense(role: _TermProfile) -> bool:
    return 2 * role.link_chars > role.chars


def _is_record(role: _TermProfile) -> bool:
    """Check whether an element is a repeated container with fixed fields, such as a comment."""
    fields = [
        child for child in role.children.values() if child.tag not in ("ol", "ul")
    ]
    is_candidate = role.tag in ("article", "div", "li") and not role.has_headline
    is_section = role.tag == "div" and any(child.tag == "h2" for child in fields)
    has_fixed_field = any(child.term.seen == role.term.seen for child in fields)
    return (
        is_candidate
        and role.term.repeated
        and len(fields) > 1
        and has_fixed_field
        and not is_section
    )


def _contains_records(role: _TermProfile) -> bool:
    dominant_children = [
        child for child in role.children.values() if 2 * child.chars > role.chars
    ]
    return _is_record(role) or any(map(_contains_records, dominant_children))


def _iter_content_profiles(role: _TermProfile) -> Iterator[_TermProfile]:
    yield role
    for child in role.children.values():
        if not child.is_frame:
            yield from _iter_content_profiles(child)


def _score_containers(role: _TermProfile, weight: float) -> None:
    # Boilerplate is down-weighted rather than excluded, because names can be misleading.
    weight *= (0.001 if role.is_frame else 1) * (0.1 if _is_record(role) else 1)
    if role.tag in _CONTAINERS and role.term.pages:
        boost = (1 + 2 * role.is_marked_article) * (
            1 + 2 * role.has_headline + 6 * _has_varying_h1(role)
        )
        role.score = weight * boost * (1 + role.prose / role.term.pages)
    for child in role.children.values():
        _score_containers(child, weight)


def _iter_candidate_paths(path: _Path) -> Iterator[_Path]:
    """Yield container and headline paths in document order. Raise ``KeyError`` on a mismatch."""
    node, role = path[-1]
    if role.tag in _CONTAINERS or role.tag == "h1":
        yield path
    for child in node.children:
        child_role = role.children[child.label]
        if child.label != TEXT:
            yield from _iter_candidate_paths((*path, (child, child_role)))


def _expand_to_article_root(path: _Path) -> _Path:
    """Walk up from the article's main container to the element that contains the whole article."""
    if any(role.is_frame and not role.has_headline for _, role in path):
        return (
            path
            if path[-1][1].is_marked_article and not path[-1][1].is_frame
            else path[:1]
        )
    article_depths = [
        depth for depth, (_, role) in enumerate(path) if role.tag == "article"
    ]
    if article_depths:
        return path[: article_depths[-1] + 1]
    if len(path) == 1 or path[-1][1].has_headline:
        return path
    (_, parent), (_, role) = path[-2:]
    return (
        path[:-1]
        if _is_repeated(role) or len(path) > 2 and _has_varying_h1(parent)
        else path
    )


def _iter_article_text(node: Node, role: _TermProfile) -> Iterator[str]:
    for child in node.children:
        child_role = role.children[child.label]
        if child.label == TEXT:
            yield child.text
        elif child_role.is_frame and child_role.has_headline and role.tag != "html":
            for *_, (candidate, candidate_role) in _iter_candidate_paths(
                ((child, child_role),)
            ):
                if candidate_role.tag == "h1" and candidate_role.varying:
                    yield from _iter_article_text(candidate, candidate_role)
        elif not _is_non_content(child_role, role):
            yield from _iter_article_text(child, child_role)


def _is_non_content(role: _TermProfile, parent: _TermProfile) -> bool:
    """Check whether an element inside the article's container should be excluded."""
    if role.is_frame:
        return True
    if role.term.label in ("p", *HEADINGS) or role.tag in (
        "h1",
        "li",
        "td",
        "th",
        "tr",
    ):
        return False
    if role.has_headline:
        return False
    # A plain list or table that never varies more likely belongs to a heavily duplicated article.
    is_template = not role.varying and (
        role.tag in _CONTAINERS or "." in role.term.label
    )
    if is_template or _is_link_dense(role):
        return True
    return _contains_records(role) and parent.score > max(
        profile.score for profile in _iter_content_profiles(role)
    )
