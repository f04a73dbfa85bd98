"""Extract article text from web pages using a wrapper inferred from all pages of each host."""

from __future__ import annotations

import functools

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    lower,
    make_valid_utf8,
    pmod,
    regexp_extract,
    xxhash64,
)

from tallyhouse.llm.arrays import split_batches_by_size
from tallyhouse.llm.articles import ArticleExtractor, parse_with_shared_names
from tallyhouse.llm.html_tokens import page_names, parse_page
from tallyhouse.llm.tasks import Batches, map_batches, text_or_empty
from tallyhouse.llm.wrappers import Term, Wrapper, expression
from tallyhouse.sources.workspace import keep

_WRAPPER_SCHEMA = "host string, n_pages long, expression string, wrapper binary"
# A task flushes its buffered wrappers once their total term count exceeds this limit.
_TERMS_PER_TASK = 200_000
_MERGES_PER_HOST = 256


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a ``wrapper`` per ``host``, along with ``n_pages`` and a readable ``expression``.

    Ids and classes that appear on only one page of a host are stripped from the tag, so wrapper
    size scales with the number of templates rather than pages. Each task builds partial wrappers
    from the pages it reads. These are merged per host in two stages, which spreads a very large
    host across many tasks. Pages whose URL is null or has no host are skipped.
    """
    host_pages = pages.select(_host(), _html()).filter(col("host") != "")
    pages_with_names = host_pages.join(keep(_shared_names(host_pages)), "host", "left")
    wrappers = map_batches(
        pages_with_names, _merge_host_wrappers, _WRAPPER_SCHEMA, column="html"
    )
    for keys in (["host", pmod(xxhash64("wrapper"), lit(_MERGES_PER_HOST))], ["host"]):
        sorted_wrappers = (
            wrappers.select("host", "wrapper")
            .repartition(*keys)
            .sortWithinPartitions("host", "wrapper")
        )
        wrappers = map_batches(
            sorted_wrappers, _merge_host_wrappers, _WRAPPER_SCHEMA, column="wrapper"
        )
    return wrappers


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` of each page, with one line per block.

    By default, ``wrappers`` are inferred from ``pages``. Extraction falls back to single-page
    heuristics for pages without a wrapper and for any part of a page that its wrapper doesn't
    match. The text is empty if the page has no article, e.g. when ``html`` is null or empty. A
    ``<br>`` ends a block.
    """
    wrappers = keep(infer_wrappers(pages)) if wrappers is None else wrappers
    host_pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), _host(), _html()
    )
    pages_with_wrappers = host_pages.join(
        wrappers.select("host", "wrapper"), "host", "left"
    ).drop("host")
    return map_batches(
        pages_with_wrappers,
        _extract_article_batches,
        "page_id long, url string, text string",
    )


def _host() -> Column:
    url = make_valid_utf8(text_or_empty("url"))
    return lower(regexp_extract(url, r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)).alias(
        "host"
    )


def _html() -> Column:
    return make_valid_utf8(text_or_empty("html")).alias("html")


def _shared_names(host_pages: DataFrame) -> DataFrame:
    """Return the ``names`` that appear on more than one distinct page of each ``host``.

    Duplicate pages count once. Hosts with only one distinct page are omitted.
    """
    pages = host_pages.withColumn("page", xxhash64("html"))
    return (
        map_batches(
            pages, _extract_page_names, "host string, page long, names array<string>"
        )
        .select("host", "page", explode("names").alias("name"))
        .groupBy("host", "name")
        .agg((F.min("page") != F.max("page")).alias("is_shared"))
        .filter("is_shared")
        .groupBy("host")
        .agg(array_join(collect_list("name"), " ").alias("names"))
    )


def _extract_page_names(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "html", 1 << 20):
        # Add an empty sentinel name so a host is still listed when its pages share no real names.
        names = [["", *page_names(html)] for html in batch["html"].to_pylist()]
        names_array = pa.array(names, pa.list_(pa.string()))
        yield batch.select(["host", "page"]).append_column("names", names_array)


def _merge_host_wrappers(batches: Batches, column: str) -> Batches:
    """Align and merge each host's pages or partial wrappers.

    Consecutive partial wrappers of the same host are always merged into a single wrapper.
    """
    wrappers: dict[str, Wrapper] = {}
    n_terms, previous_host = 0, None
    parse_names = functools.lru_cache(maxsize=256)(
        lambda names: frozenset(names.split())
    )
    for batch in split_batches_by_size(batches, column, 1 << 20):
        for row_index, host in enumerate(batch["host"].to_pylist()):
            content = batch[column][row_index].as_py()
            if n_terms > _TERMS_PER_TASK and (
                column == "html" or host != previous_host
            ):
                yield _wrappers_to_batch(wrappers)
                wrappers, n_terms = {}, 0
            n_terms += host not in wrappers
            wrapper = wrappers.setdefault(host, Wrapper())
            previous_host = host
            n_terms -= wrapper.size
            if column == "wrapper":
                wrapper.add_wrapper(Term.from_bytes(content))
            elif (names := batch["names"][row_index].as_py()) is None:
                wrapper.add_page(parse_page(content))
            else:
                wrapper.add_page(parse_with_shared_names(content, parse_names(names)))
            n_terms += wrapper.size
    if wrappers:
        yield _wrappers_to_batch(wrappers)


def _wrappers_to_batch(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
    roots = [wrapper.root for wrapper in wrappers.values()]
    return pa.record_batch(
        {
            "host": list(wrappers),
            "n_pages": [root.pages for root in roots],
            "expression": [expression(root) for root in roots],
            "wrapper": [root.to_bytes() for root in roots],
        }
    )


def _extract_article_batches(batches: Batches) -> Batches:
    get_extractor = functools.lru_cache(maxsize=256)(
        lambda data: ArticleExtractor(Term.from_bytes(data))
    )
    for batch in split_batches_by_size(batches, "html", 1 << 20):
        texts = []
        for html, wrapper in zip(
            batch["html"].to_pylist(), batch["wrapper"].to_pylist()
        ):
            if wrapper:
                extractor = get_extractor(wrapper)
                page = parse_with_shared_names(html, extractor.names)
            else:
                page = parse_page(html)
                extractor = ArticleExtractor.of_single_page(page)
            texts.append("\n".join(extractor.blocks(page)))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
