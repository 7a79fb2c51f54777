"""Extract the main text of web pages by removing each site's template (boilerplate).

Every element subtree of every page is hashed, and Spark counts how many pages of a *section* contain each hash.
A page's sections are its host and every folder on its path, such as ``/de/`` and ``/de/sport/``. Subtrees that recur
on many of a section's pages form its template and are removed from those pages, whatever their tag or class names.
Adverts and comments vary between pages, and a host may have only one page, so ``markup`` also drops elements that
the page itself marks as non-article content.

Only hashes are shuffled, after map-side aggregation, so a skewed host with a third of all pages is not a bottleneck.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labourpanel.llm import markup
from labourpanel.llm.frames import (
    MaterialisedTable,
    pack_columns,
    materialise_with_stats,
    unpack_columns,
)
from labourpanel.llm.url_filter import extract_host
from labourpanel.session import materialise

# Sentinel for the whole page in its list of subtree hashes. Real hashes are never negative.
WHOLE_PAGE = -1

# A subtree found on this share of a section's pages is removed even if it appears among the article's paragraphs.
CONSTANT_SHARE = 0.8


def _parse_pages(html: pa.Array) -> Iterator[markup.Page]:
    for content in html.cast(pa.large_binary()):
        yield markup.Page(
            (content.as_py() or b"").decode("utf-8-sig", errors="replace")
        )


def _fingerprint_pages(html: pa.Array) -> pa.Array:
    fingerprints = [
        (markup.text_hash(markup.main_text(page)), [WHOLE_PAGE, *page.subtrees()])
        for page in _parse_pages(html)
    ]
    return pa.array(
        fingerprints,
        pa.struct([("article", pa.int64()), ("subtrees", pa.list_(pa.int64()))]),
    )


def _extract_main_texts(
    html: pa.Array, frequent: pa.Array, constant: pa.Array
) -> pa.Array:
    def to_set(hashes: pa.ListScalar) -> set[int]:
        return set(hashes.values.to_numpy().tolist()) if hashes.is_valid else set()

    return pa.array(
        map(
            markup.main_text,
            _parse_pages(html),
            map(to_set, frequent),
            map(to_set, constant),
        ),
        pa.string(),
    )


def _hash_url_sections(url: Column) -> Column:
    """Return a hash for each folder in the URL path, innermost first, followed by the hash of the host."""
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)
    folders = F.regexp_extract_all(path, F.lit("/([^/]+)(?=/)"))
    host = F.array(F.xxhash64(extract_host(url)))
    return F.aggregate(
        folders,
        host,
        lambda acc, folder: F.array_prepend(acc, F.xxhash64(acc[0], folder)),
    )


def learn_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.02
) -> DataFrame:
    """Return the ``frequent`` subtree hashes, and their ``constant`` subset, for each ``host`` and ``section``.

    A subtree is frequent if it appears on at least ``min_pages`` pages and ``min_share`` of the section's pages.
    Duplicates of an article count as one page. A section's list is therefore at most ``1 / min_share`` times as long
    as an average page's.
    """
    fingerprint_udf = F.arrow_udf(
        _fingerprint_pages, "article long, subtrees array<long>"
    )
    pages_with_host = pages.select(
        extract_host(F.col("url")).alias("host"), "url", "html"
    ).filter(F.col("host") != "")
    fingerprints = pages_with_host.select(
        "host", "url", fingerprint_udf("html").alias("page")
    )
    section_pages = fingerprints.select(
        "host", F.explode(_hash_url_sections(F.col("url"))).alias("section"), "page"
    )
    keys = ["host", "section"]
    deduplicated = section_pages.groupBy(*keys, "page.article").agg(
        F.min("page.subtrees").alias("subtrees")
    )
    subtree_counts = (
        deduplicated.select(*keys, F.explode("subtrees").alias("subtree"))
        .groupBy(*keys, "subtree")
        .count()
    )
    recurring = materialise(subtree_counts.filter(F.col("count") >= min_pages))
    is_whole_page = F.col("subtree") == WHOLE_PAGE
    page_counts = materialise_with_stats(
        recurring.filter(is_whole_page).select(*keys, F.col("count").alias("pages"))
    )
    share = F.col("count") / F.col("pages")
    # Add one to the denominator so that a section of only three or four pages cannot mark a subtree as constant.
    is_constant = F.col("count") / (F.col("pages") + 1) > CONSTANT_SHARE
    return (
        recurring.filter(~is_whole_page)
        .join(page_counts.side, keys)
        .filter(share >= min_share)
        .groupBy(keys)
        .agg(
            F.collect_list("subtree").alias("frequent"),
            F.collect_list(F.when(is_constant, F.col("subtree"))).alias("constant"),
        )
    )


def _with_templates(pages: DataFrame, templates: MaterialisedTable) -> DataFrame:
    """Pack the pages and join each to the combined ``frequent`` and ``constant`` hashes of all its sections.

    Many pages are alone in their folder, so the lists are merged once per ``nearest`` section that has a template.
    """
    sections = _hash_url_sections(F.col("url"))
    paths = pages.select(sections.alias("sections")).distinct()
    ancestors = paths.select(
        F.col("sections")[0].alias("folder"),
        F.posexplode("sections").alias("steps", "section"),
    )
    by_folder = ancestors.join(templates.side, "section", "left_semi").groupBy("folder")
    folders = materialise(
        by_folder.agg(
            F.min_by("section", "steps").alias("nearest"),
            F.array_agg("section").alias("all"),
        )
    )
    inherited = (
        folders.select("nearest", F.explode("all").alias("section"))
        .distinct()
        .join(templates.side, "section")
    )
    merge_exprs = (
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in ("frequent", "constant")
    )
    nearest = materialise_with_stats(folders.drop("all"))
    merged = materialise_with_stats(inherited.groupBy("nearest").agg(*merge_exprs))
    return (
        pack_columns(pages, folder=sections[0])
        .join(nearest.side, "folder", "left")
        .join(merged.side, "nearest", "left")
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add each page's article ``text`` from ``url`` and ``html``, with one block per line and HTML entities decoded.

    ``templates`` are learned from ``pages`` unless provided; without a ``section`` column they apply to whole hosts.
    All rows are returned, including duplicates, and pages are never truncated. Null or empty HTML, or a page without
    an article, gives an empty string. No template is applied if the URL is null or has no host. An input column named
    ``text`` is replaced.
    """
    if templates is None:
        templates = learn_templates(pages)
    elif "section" not in templates.columns:
        templates = templates.withColumn("section", F.xxhash64("host"))
    joined = _with_templates(
        pages,
        materialise_with_stats(templates.select("section", "frequent", "constant")),
    )
    extract_udf = F.arrow_udf(_extract_main_texts, "string")
    return unpack_columns(
        joined.withColumn("text", extract_udf("row.html", "frequent", "constant")),
        "text",
    )
