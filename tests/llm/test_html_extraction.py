"""Tests for wrapper inference and article extraction on synthetic sites."""

import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.articles import ArticleExtractor
from tallyhouse.llm.html_extraction import extract_articles, infer_wrappers
from tallyhouse.llm.html_tokens import TEXT, parse_page
from tallyhouse.llm.wrappers import Term, Wrapper, expression
from tests.comparison import to_multiset
from tests.llm.corpus import PAGES_SCHEMA, with_conflicting_columns, words

# The templates cover semantic tags and descriptive, misleading or opaque class names and IDs.
SITE_TEMPLATES = {
    "semantic": """<header><h1>The Site</h1>{menu}</header><main><article><header><h1>{title}</h1>
        </header>{body}<aside>{other}</aside><footer>{other}</footer></article>
        <section id="comments">{comments}</section></main><form><p>{other}</p></form>""",
    "named": """<div id="top">{menu}</div><div class="cookie-notice">{other}</div>
        <div class="page has-sidebar"><div class="post post-{id}"><h1>{title}</h1>
        <div class="ad">{other}</div>{body}</div><div class="sidebar"><p>{other}</p></div></div>""",
    "opaque": """<div class="k1">{menu}</div><div class="k2"><h1>{title}</h1><div class="k3">{body}
        <div class="k4">Sign up for our letter today.</div>{menu}</div>
        <div class="k5"><h3>Readers say</h3>{comments}</div></div><div class="k6">{other}</div>""",
    "flat": """<div class="x">{other}</div><div class="y"><h1>{title}</h1>{body}
        <div class="z">{comments}</div></div><div class="w">All ours since 1999</div>""",
    "table": """<form><table><tr><td class="a">{menu}<td class="b"><h1>{title}</h1>{body}
        <td class="c">{other}</table></form>""",
    "bare": """<div>{menu}</div><div>{other}</div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>All ours since 1999</div>""",
    "baretable": """<table><tr><td colspan=3>The Site<tr><td>{menu}<td><h1>{title}</h1>{body}
        <td><p>{other}</p><tr><td>{other}</table>""",
    "masthead": """<div class="a"><h1>The Site</h1>{menu}</div><div class="b"><h2>{title}</h2>{body}
        </div><div class="c">{comments}</div>""",
    "wrapped": """<div class="content-sidebar-wrap"><div class="storyBody"><h1>{title}</h1>
        <div class="adSlot">{other}</div>{body}</div><div class="sideBar"><p>{other}</div></div>""",
}


def make_site_page(site, page_id):
    """Generate a page for the site and return its HTML and expected article text."""
    rng = random.Random(page_id)

    def make_sentence(max_words=40):
        return " ".join(words(rng, rng.randint(5, max_words)))

    title = make_sentence(8)
    blocks = [
        (rng.choice(["p"] * 5 + ["h2", "blockquote"]), make_sentence())
        for _ in range(page_id % 7 + 1)
    ]
    content = SITE_TEMPLATES[site].format(
        id=page_id,
        title=title,
        body="".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        menu="<ul>"
        + "".join(f"<li><a href='/'>{word}</a>" for word in words(rng, 5))
        + "</ul>",
        other=make_sentence(),
        comments="".join(
            f"<div class='q'><div class='r'>{make_sentence(6)}</div><p>{make_sentence(90)}</p></div>"
            for _ in range(page_id % 9)
        ),
    )
    return content, "\n".join([title, *(text for _, text in blocks)])


def induce_wrapper_root(*pages):
    wrapper = Wrapper()
    for page in pages:
        wrapper.add_page(parse_page(page))
    return wrapper.root


def extract_article_blocks(page):
    tree = parse_page(page)
    return ArticleExtractor.of_single_page(tree).blocks(tree)


def token_stream(node):
    child_tokens = "".join(map(token_stream, node.children))
    return TEXT if node.label == TEXT else f"<{node.label}>{child_tokens}</>"


def test_mismatches_generalise_to_slots_optionals_and_repeated_groups():
    wrapper = induce_wrapper_root(
        "<h1>Same</h1><dt>a<dd>b</dd><p>c",
        "<h1>Same</h1><h2>d</h2><dt>e<dd>f<dt>g<dd>h</dd><p>i<p>j",
    )
    assert expression(wrapper) == (
        "<html><h1>#same</>(<h2>#same</>)?(<dt>#text</><dd>#text</>)+(<p>#text</>)+</>"
    )


markup_strategy = st.lists(
    st.sampled_from(
        ["<div>", "</div>", "<p>x</p>", "<h2>y</h2>", "<ul></ul>", "<pre></pre>", "z"]
    ),
    max_size=9,
).map("".join)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(markup_strategy, min_size=1, max_size=3),
    st.lists(markup_strategy, min_size=1, max_size=3),
)
def test_merged_wrapper_matches_all_input_pages(left_pages, right_pages):
    merged = Wrapper()
    for pages in (left_pages, right_pages):
        merged.add_wrapper(Term.from_bytes(induce_wrapper_root(*pages).to_bytes()))
    pattern = expression(merged.root).replace("#same", TEXT)
    assert merged.root.pages == len(left_pages + right_pages)
    for page in left_pages + right_pages:
        assert re.fullmatch(pattern, token_stream(parse_page(page)))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;lt; <b>b</b>c&#233;\n\t d <p> </p><P>e<br>f",
            ["a &lt; bcé d", "e", "f"],
        ),
        (
            "<script>'</p><p>'</script><p title='>'>1 < 2<!-- <p>no --></p><style>p{}",
            ["1 < 2"],
        ),
        ('<title>no</title><article><p>cut <a href="/of', ["cut"]),
        ("<article><p><a href=/>a link</a></p></article><footer>no", ["a link"]),
        ("<nav>no</nav><div class=ad>no</div><article></article>", []),
        ("<div class=ad>no</div>", []),
        ("just text", ["just text"]),
        ("<table><tr><td><p>one<p>two<td><p>three</table>", ["one", "two", "three"]),
        (
            "<div><h1>a</h1><div id=x><p>b</div><aside>no</aside><div id=y>c</div>",
            ["a", "b", "c"],
        ),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(10),
)
def test_handles_malformed_and_edge_case_markup(page, blocks):
    assert extract_article_blocks(page) == blocks


def test_extracts_articles_across_site_templates(frame):
    rows, expected = [], {}
    for page_id in range(20 * len(SITE_TEMPLATES)):
        site = list(SITE_TEMPLATES)[page_id // 20]
        content, expected[page_id] = make_site_page(site, page_id)
        rows.append((page_id, f"https://{site}.example/{page_id}", content))
    pages_df = frame(PAGES_SCHEMA, rows).repartition(4)
    assert (
        dict(extract_articles(pages_df).select("page_id", "text").collect()) == expected
    )
    hosts_df = infer_wrappers(pages_df).select("host", "n_pages")
    assert to_multiset(hosts_df) == to_multiset(
        (f"{site}.example", 20) for site in SITE_TEMPLATES
    )


def make_host_pages(frame, html_pages):
    rows = [
        (page_id, f"https://a.example/{page_id}", page)
        for page_id, page in enumerate(html_pages)
    ]
    return frame(PAGES_SCHEMA, rows).repartition(3)


def collect_texts(articles_df):
    return [row.text for row in sorted(articles_df.collect())]


@pytest.mark.parametrize("n_pages", [20, 4200])
def test_page_specific_ids_do_not_affect_text_or_wrapper(frame, n_pages):
    base_pages, articles = zip(
        *(make_site_page("opaque", page_id) for page_id in range(n_pages))
    )
    html_pages = [
        re.sub('<(h1|h2|div class="k3")', rf'<\1 id="s{page_id}x"', page)
        for page_id, page in enumerate(base_pages)
    ]
    pages_df = make_host_pages(frame, html_pages + html_pages[:5])
    assert collect_texts(extract_articles(pages_df)) == [*articles, *articles[:5]]
    wrapper = Term.from_bytes(infer_wrappers(pages_df).first().wrapper)
    assert len(list(wrapper.walk())) == len(
        list(induce_wrapper_root(*base_pages).walk())
    )


def test_page_specific_id_excludes_advert_but_not_heading(frame):
    template = "<article><h2 id=share-{0}x>Shares {0}</h2><div id=ad-{0}x>Buy {0}</div><p>Up by {0}"
    pages_df = make_host_pages(frame, map(template.format, range(5)))
    assert collect_texts(extract_articles(pages_df)) == [
        f"Shares {n}\nUp by {n}" for n in range(5)
    ]


def test_infers_full_template_with_thousands_of_elements(frame):
    menu = "".join(f"<li class='m{i}x'><a>{i}</a>" for i in range(4200))
    html_pages, articles = zip(
        *(make_site_page("opaque", page_id) for page_id in range(12))
    )
    pages_df = make_host_pages(
        frame, [f"<nav>{menu}</nav>{page}" for page in html_pages]
    )
    assert collect_texts(extract_articles(pages_df)) == list(articles)


def test_wrapper_still_applies_outside_unknown_subtree(frame):
    wrappers_df = infer_wrappers(
        make_host_pages(frame, [make_site_page("opaque", n)[0] for n in range(20)])
    )
    page, article = make_site_page("opaque", 20)
    page = page.replace(
        '<div class="k4">', '<pre>new</pre><aside>no</aside><div class="k4">'
    )
    assert collect_texts(
        extract_articles(make_host_pages(frame, [page]), wrappers_df)
    ) == [f"{article}\nnew"]


def test_handles_edge_case_pages(frame):
    duplicate_page, article = make_site_page("named", 3)
    lines = [f"line {i}" for i in range(4096 + 9)]
    irregular_page = "".join(f"<p class='c{i}x'>{line}" for i, line in enumerate(lines))
    cases = [
        (1, "http://a.example", None, ""),
        (2, "http://a.example", "", ""),
        (None, None, "<p>no address", "no address"),
        (3, "not a url", "<p>x" * 50_000, "\n".join("x" * 50_000)),
        (4, "http://unruly.example", irregular_page, "\n".join(lines)),
        *[(5, "http://copies.example", duplicate_page, article)] * 4,
    ]
    pages_df = with_conflicting_columns(
        frame(PAGES_SCHEMA, [case[:3] for case in cases])
    )
    assert to_multiset(extract_articles(pages_df)) == to_multiset(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_articles(frame(PAGES_SCHEMA, [])).count() == 0


def test_extracts_article_element_text_from_sample_pages(spark, folders):
    expected = {}
    for page in queries.read_table(spark, folders["medium"], "pages").collect():
        article_html = re.search("<article>(.*?)(</article>|$)", page.html, re.DOTALL)[
            1
        ]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article_html)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    articles_df = queries.page_articles(spark, folders["medium"]).drop("url")
    assert to_multiset(articles_df) == to_multiset(
        (page_id, text, len(text)) for page_id, text in expected.items()
    )
