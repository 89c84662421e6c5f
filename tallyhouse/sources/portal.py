"""Parse the saved pages of a bulk download portal. An index links to one bucket per period; each bucket lists files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

from tallyhouse.sources import markup

# XPath selectors for locating links on the portal's pages.
_INDEX_CONTENT_XPATH = ".//*[@id='pt-portlet-content-17448']/table"
_BUCKET_LINKS_XPATH = ".//td[@class='listText']/a"
_FILE_LINKS_XPATH = ".//*[@id='outerTable']//span[@class='listSubtitle']/a"
_PAGINATION_LINK_TEXT = "more..."


def parse_bucket_links(responses: DataFrame) -> DataFrame:
    """Return the distinct bucket links as ``site``, ``label`` and ``href`` (if any). Maintenance pages yield none."""
    links = inline(
        markup.anchors("body", _BUCKET_LINKS_XPATH, provided=_INDEX_CONTENT_XPATH)
    )
    index_links = responses.filter(col("kind") == "index").select("site", links)
    bucket_links = index_links.filter(~col("text").isin("", _PAGINATION_LINK_TEXT))
    return (
        bucket_links.select("site", col("text").alias("label"), "href")
        .fillna({"href": ""})
        .distinct()
    )


def build_file_manifest(responses: DataFrame) -> DataFrame:
    """Build a manifest with one row per file listed in a bucket and one per bucket link that cannot be followed.

    ``error`` is ``bad_label`` if a bucket is not labelled ``<year>_<period>``, ``no_page`` if its page was not saved,
    and ``bad_onclick`` if a file link's ``onclick`` handler contains no URL.
    """
    # Pages are parsed before the join, so each is parsed once and only its links are shuffled.
    pages = responses.filter("body IS NOT NULL AND url <> ''").select(
        col("url").alias("href"),
        markup.anchors("body", _FILE_LINKS_XPATH).alias("files"),
    )
    label_parts = split("label", "_")
    bucket_error = when(size(label_parts) != 2, "bad_label").when(
        col("files").isNull(), "no_page"
    )
    entries = when(bucket_error.isNull(), col("files")).otherwise(array(lit(None)))
    buckets = parse_bucket_links(responses).join(pages, "href", "left")
    file_links = buckets.select(
        "site",
        "label",
        bucket_error.alias("bucket_error"),
        explode(entries).alias("file"),
    )

    is_valid_bucket = col("bucket_error").isNull()
    onclick = col("file.onclick")
    tokens = regexp_extract_all("file.text", lit(r"(?U)\S+"), 0)
    url = replace(regexp_extract(onclick, r"\(([^()]*)", 1), lit("'"))
    return file_links.select(
        "site",
        "label",
        when(is_valid_bucket, get(label_parts, 0)).alias("year"),
        when(is_valid_bucket, get(label_parts, 1)).alias("period"),
        get(tokens, 0).alias("filename"),
        get(tokens, 1).alias("filesize"),
        when(onclick.contains("("), url).alias("url"),
        coalesce("bucket_error", when(~onclick.contains("("), "bad_onclick")).alias(
            "error"
        ),
    )
