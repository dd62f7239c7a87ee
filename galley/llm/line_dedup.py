"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from galley.llm.expressions import sorted_contains
from galley.operators.skew import BROADCAST_LIMIT, join_lookup
from galley.session import materialize

# Leading and trailing whitespace to ignore when comparing lines.
_TRIM_CHARS = " \t\r\x0b\x0c"


def find_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.02,
    min_pages: int = 4,
    site_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return (site, line_hash, line_pages, site_pages) for each line on more than `max_ratio` of its site's pages.

    A line must also appear on at least `min_pages` pages; otherwise every line of a small site would be boilerplate.
    Lines are split on LF, trimmed and compared by a 64-bit hash; blank lines are never boilerplate. A line counts
    once per page, and each site's pages are deduplicated by text so that the content of a frequently fetched page
    is not mistaken for boilerplate. Rows with a null site or text are ignored.

    Only hashes are shuffled, and they are pre-aggregated within each task, which avoids skew from hot sites or
    hot lines.
    """
    text = col(text_col)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(_TRIM_CHARS)) != ""
    )
    hashed_pages = pages.filter(col(site_col).isNotNull() & text.isNotNull()).select(
        col(site_col).alias("site"),
        xxhash64(text).alias("page_hash"),
        array_distinct(transform(non_blank_lines, _line_hash)).alias("line_hashes"),
    )
    distinct_pages = materialize(hashed_pages.distinct())
    site_counts = materialize(
        distinct_pages.groupBy("site").agg(count("*").alias("site_pages"))
    )
    lines = distinct_pages.select("site", explode("line_hashes").alias("line_hash"))
    line_counts = lines.groupBy("site", "line_hash").agg(count("*").alias("line_pages"))
    frequent_lines = materialize(line_counts.filter(col("line_pages") >= min_pages))
    return join_lookup(frequent_lines, site_counts, ["site"]).filter(
        col("line_pages") / col("site_pages") > max_ratio
    )


def remove_lines(
    pages: DataFrame,
    boilerplate: DataFrame,
    id_col: str = "doc_id",
    site_col: str = "source",
    text_col: str = "text",
    count_col: str | None = "lines_removed",
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Return every row of `pages`, removing the lines that `find_boilerplate` identified for its site.

    The remaining lines keep their order and content. Null text stays null, and a page with only boilerplate becomes
    empty. `count_col` is added or overwritten with the number of lines removed; other columns are unchanged.

    A site's boilerplate list is at most 1 / `max_ratio` times as long as its average page, regardless of page count.
    If all lists fit within `broadcast_limit`, no text is shuffled. Otherwise it is shuffled once, with skewed sites
    split across tasks.
    """
    hashes_by_site = materialize(
        boilerplate.groupBy("site").agg(
            sort_array(collect_list("line_hash")).alias("listed")
        )
    )
    keyed_df = pages.select(
        col(site_col).alias("site"),
        xxhash64(id_col, text_col).alias("lot"),
        struct("*").alias("page"),
    )
    joined_df = join_lookup(
        keyed_df, hashes_by_site, ["site"], "left", broadcast_limit, deal_by=["lot"]
    )
    split_df = joined_df.withColumn("lines", split(col("page")[text_col], "\n"))
    cleaned_df = split_df.withColumn(
        "kept",
        F.filter(
            "lines", lambda line: ~sorted_contains(col("listed"), _line_hash(line))
        ),
    )
    page = col("page").withField(text_col, array_join("kept", "\n"))
    if count_col:
        page = page.withField(
            count_col, coalesce(array_size("lines") - array_size("kept"), lit(0))
        )
    return cleaned_df.select(page.alias("page")).select("page.*")


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_TRIM_CHARS)))
