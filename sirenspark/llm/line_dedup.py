"""Remove boilerplate lines that repeat across the pages of a site.

A line's frequency on a site is the number of its pages that contain the line,
divided by all pages of the site. Lines above a ratio are dropped from the
site's pages; the same line stays on sites where it is rare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenspark import session as ss

#: Share of a site's pages above which a line is boilerplate.
MOST_PAGES = 0.02


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def _key(line: Column) -> Column:
    """128 bits that stand for a line without surrounding white space; null for a blank line."""
    text = F.trim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(text != "", F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)))


def _page_key(text: Column) -> Column:
    """128 bits that stand for a whole text, other than those of an equal line."""
    return F.when(text.isNotNull(), F.struct(F.xxhash64(F.lit(2), text), F.xxhash64(F.lit(3), text)))


def drop_site_boilerplate(pages: DataFrame, host: Column, text_col: str = "text", *, most_pages: float = MOST_PAGES) -> DataFrame:
    """Rewrite ``text_col`` without its site's boilerplate lines.

    All columns and rows are kept; ``n_lines`` and ``n_dropped_lines`` are
    added (or replaced). Lines end at line feeds and are compared without
    surrounding white space; blank lines always stay, and so do lines of a single
    page, which repeat nothing. A page whose whole text is as frequent on the site
    as boilerplate is left as it is, since its lines repeat a page. So are pages
    without a host. A null text stays null, with no lines.
    """
    kept = [c for c in pages.columns if c not in ("n_lines", "n_dropped_lines")]
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), host.alias("host"), F.col(text_col).alias("text"))
    lines = F.split("text", "\n")
    keys = F.array_append(F.array_distinct(F.transform(lines, _key)), _page_key(F.col("text")))
    hosted = rows.select("host", keys.alias("keys")).where("host is not null")
    totals = hosted.groupBy("host").agg(F.count("*").alias("pages"))
    found = (hosted.select("host", F.explode("keys").alias("key")).where("key is not null")
             .groupBy("host", "key").agg(F.count("*").alias("n")).where("n > 1"))
    # A site has at most (lines per page / most_pages) such lines, and 1 / most_pages such texts.
    frequent = (found.join(totals, "host").where(F.col("n") > most_pages * F.col("pages"))
                .groupBy("host").agg(F.collect_list("key").alias("frequent")))
    frequent = ss.materialize(frequent, "boilerplate")

    stays = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("frequent", _key(x)), F.lit(False)))
    whole = F.coalesce(F.array_contains("frequent", _page_key(F.col("text"))), F.lit(False))
    cleaned = rows.join(frequent, "host", "left").select(
        "page", "text", F.when(F.col("frequent").isNull() | whole, lines).otherwise(stays).alias("left"))
    n = F.coalesce(F.size(lines), F.lit(0))
    return cleaned.select(
        *[F.array_join("left", "\n").alias(c) if c == text_col else F.col("page")[c].alias(c) for c in kept],
        F.when(F.col("text").isNull(), 0).otherwise(n).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(n - F.size("left")).alias("n_dropped_lines"))


def document_lines(spark, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return drop_site_boilerplate(docs, F.col("source")).select("doc_id", "source", "text", "n_lines", "n_dropped_lines")
