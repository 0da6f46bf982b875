"""Crawled pages of an affidavit site: links on index pages and tables on constituency pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.markup import (
    extract_attribute,
    extract_elements,
    extract_texts,
    strip_hidden_markup,
)
from tallyhouse.operators.groups import keep_last
from tallyhouse.operators.joins import join_skewed
from tallyhouse.sources.headers import Layout

# The part of an address that marks a constituency's list of candidates.
CANDIDATE_LIST_URL = "index.php?action=show_candidates&constituency_id="
# Words by which the first row of a candidate table is recognised.
CANDIDATE_TABLE_KEYWORDS = ("candidate", "party")
ROWS_PER_BLOCK = 256


def _filter_successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter("status = 200 AND html IS NOT NULL")


def get_latest_pages(pages: DataFrame, page_type: str) -> DataFrame:
    """The pages of one type that are the latest successful fetch of their address."""
    # Pages of another type can supersede these, but their text needn't be shuffled for that.
    wanted_html = F.when(F.col("page_type") == page_type, F.col("html")).alias("html")
    fetches = _filter_successful_fetches(pages).select(
        "url", "page_id", "year", wanted_html
    )
    return keep_last(fetches, ["url"], "page_id").filter(F.isnotnull("html"))


def extract_constituency_links(pages: DataFrame, year: int | None = None) -> DataFrame:
    """The constituency links of the current index pages, each with the current page that it leads to."""
    index = get_latest_pages(pages, "index").withColumnRenamed(
        "page_id", "index_page_id"
    )
    if year is not None:
        index = index.filter(F.col("year") == year)
    hrefs = F.transform("anchors", lambda anchor: extract_attribute(anchor, "href"))
    decoded = index.withColumn(
        "anchors", extract_elements(strip_hidden_markup("html"), "a")
    ).select(
        "index_page_id",
        "year",
        "url",
        extract_texts(hrefs).alias("href"),
        extract_texts("anchors").alias("name"),
    )
    wanted = F.filter(
        F.arrays_zip("href", "name"),
        lambda link: link["href"].contains(CANDIDATE_LIST_URL),
    )
    href = F.col("link.href")
    below_index = F.concat(F.rtrim("url", F.lit("/")), F.lit("/"), href)
    links = decoded.select("*", F.posexplode(wanted).alias("place", "link")).select(
        "index_page_id",
        (F.col("place") + 1).alias("link_no"),
        "year",
        F.col("link.name").alias("constituency_name"),
        F.when(href.startswith("http"), href).otherwise(below_index).alias("url"),
    )
    targets = (
        _filter_successful_fetches(pages)
        .groupBy("url")
        .agg(F.max("page_id").alias("page_id"))
    )
    return join_skewed(links, targets, ["url"], spread_by=["index_page_id", "link_no"])


def extract_candidate_table_rows(
    pages: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Rows (page_id, table_no, row_no, headers, cells) of the candidate tables on current constituency pages.

    Rows with fewer cells than headers are skipped. Rows are dealt out in blocks before they are cut into
    cells, so that a huge table occupies many tasks.
    """
    layout = layout or {}
    tables = (
        get_latest_pages(pages, "constituency")
        .select(
            "page_id",
            F.posexplode(extract_elements(strip_hidden_markup("html"), "table")).alias(
                "place", "markup"
            ),
        )
        .select(
            "page_id",
            (F.col("place") + 1).alias("table_no"),
            extract_elements("markup", "tr").alias("lines"),
        )
        .withColumn(
            "headers",
            extract_texts(
                extract_elements(F.coalesce(F.get("lines", 0), F.lit("")), "t[dh]")
            ),
        )
        .filter(
            F.lower(F.array_join("headers", "")).rlike(
                "|".join(CANDIDATE_TABLE_KEYWORDS)
            )
        )
        .withColumns(dict(layout))
    )
    return (
        tables.select(
            "page_id",
            "table_no",
            "headers",
            *layout,
            F.posexplode("lines").alias("row_no", "line")
        )
        .filter("row_no > 0")
        .repartition("page_id", "table_no", F.floor(F.col("row_no") / ROWS_PER_BLOCK))
        # As a generator's output, the line isn't cut up again for each use of its cells.
        .withColumn("cells", F.explode(F.array(extract_elements("line", "td"))))
        .filter(F.size("cells") >= F.size("headers"))
        .withColumn("cells", extract_texts(F.slice("cells", 1, F.size("headers"))))
        .select("page_id", "table_no", "row_no", "headers", "cells", *layout)
    )
