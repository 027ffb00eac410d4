"""Extract the main text of web pages by removing boilerplate repeated across each site.

The first pass hashes every element subtree, both with its text and as markup only, and counts the
hashes per host. The second pass removes the repeated subtrees. Only hashes are aggregated, keyed by
host and hash, so a skewed host is still distributed across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.columns import (
    passthrough_struct,
    sanitize_text,
    url_host,
    with_arrow_fields,
)
from ratinglab.llm.kernels.main_text import main_texts, subtree_hashes
from ratinglab.operators.lookup import dimension, lookup
from ratinglab.sources.storage import scratch_table

RESULT_COLUMNS = ("text", "n_chars", "n_template_blocks")

# Sentinel for the page itself. Subtree hashes are never negative, so it cannot collide with one.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for treating a subtree as part of a host's template.

    A subtree must occur on at least `min_pages` pages. Outside the article, it is removed if its
    text or markup occurs on `common_share` of the host's pages, which catches ads and comments
    whose text varies. Inside the article, that rule only applies to containers without prose.
    Anything else needs identical text on `fixed_share` of the pages, which preserves popular quotes.

    Templates miss rare banners and hosts with too few pages. For those, `use_cues` removes elements
    whose tags and class names clearly indicate boilerplate, but never the page's main content.
    """

    min_pages: int = 3
    common_share: float = 0.2
    fixed_share: float = 0.8
    use_cues: bool = True


def detect_site_templates(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return the `common` and `fixed` subtree hashes for each `host` that has a template.

    Pages with the same article count once, so a heavily duplicated page does not become a template.
    Pages without a host are ignored. Regardless of a host's page count, its array sizes are bounded
    by the average number of subtrees seen per article divided by `common_share`.
    """
    html_df = pages.select(
        url_host(sanitize_text("url")).alias("host"),
        sanitize_text("html").alias("html"),
    )
    hashed_df = with_arrow_fields(
        html_df.where("host != ''"),
        partial(subtree_hashes, use_cues=settings.use_cues),
        {"article": "BIGINT", "subtrees": "ARRAY<BIGINT>"},
        F.col("html"),
    )
    subtree = F.explode(F.array_append("subtrees", F.lit(_WHOLE_PAGE).cast("long")))
    counts_df = scratch_table(
        hashed_df.select("host", "article", subtree.alias("subtree"))
        .groupBy("host", "subtree")
        .agg(F.count_distinct("article").alias("n_pages"))
        .where(F.col("n_pages") >= settings.min_pages)
    )
    is_page = F.col("subtree") == _WHOLE_PAGE
    host_counts_df = counts_df.where(is_page).select(
        "host", F.col("n_pages").alias("host_pages")
    )
    page_fraction = F.col("n_pages") / F.col("host_pages")
    return (
        lookup(counts_df.where(~is_page), dimension(host_counts_df, "host"))
        .where(page_fraction >= settings.common_share)
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("common"),
            F.collect_list(
                F.when(page_fraction >= settings.fixed_share, F.col("subtree"))
            ).alias("fixed"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    templates: DataFrame | None = None,
) -> DataFrame:
    """Add each full `html` page's main `text`, its `n_chars` and the `n_template_blocks` removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order. Scripts, styles and link lists are dropped. `templates` may
    come from an earlier crawl; by default they are detected from `pages`.

    Null or empty pages produce empty text, and malformed HTML is parsed on a best-effort basis.
    Pages whose `url` is null or has no host are extracted without a template. The output has one
    row per input row, including duplicates, so empty input gives empty output. Input columns are
    preserved unless a result column has the same name.
    """
    templates = (
        detect_site_templates(pages, settings) if templates is None else templates
    )
    keyed_df = pages.select(
        passthrough_struct(pages, *RESULT_COLUMNS),
        url_host(sanitize_text("url")).alias("host"),
    )
    extracted_df = with_arrow_fields(
        lookup(keyed_df, dimension(templates, "host")),
        partial(main_texts, use_cues=settings.use_cues),
        {"text": "STRING", "n_template_blocks": "BIGINT"},
        sanitize_text("row.html"),
        F.col("common"),
        F.col("fixed"),
    )
    result_df = extracted_df.withColumn("n_chars", F.length("text").cast("long"))
    return result_df.select("row.*", *RESULT_COLUMNS)
