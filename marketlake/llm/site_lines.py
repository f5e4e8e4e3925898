"""Remove boilerplate lines: those that a large share of a site's pages repeat.

Menus, footers and licence lines are normal text on one page and noise over a whole
site. For every site, the pages that contain a line are divided by all of its pages;
lines above ``ratio`` are dropped from the pages of that site, and only there. Copies of
a page count as one page: a text that is published often is no boilerplate.

Lines travel as 16-byte digests and are counted before they are shuffled, so neither a
site with a third of all pages nor a line on most pages lands in one task. A site can
have at most (mean lines per page) / ratio lines above the ratio, whatever its size,
so its list of dropped lines stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.storage import saved

BLANKS = " \t\n\x0b\x0c\r"


def _digest(line: Column) -> Column:
    return F.unhex(F.md5(F.btrim(line, F.lit(BLANKS))))


def boilerplate_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """Per site, the digests of its boilerplate lines, as (``site``, ``lines``)."""
    pages = docs.where(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.col(text).alias("text"))
    lines = F.array_distinct(
        F.transform(
            F.filter(F.split("text", "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != ""),
            lambda line: _digest(line),
        )
    )
    distinct = pages.select("site", F.unhex(F.md5("text")).alias("page"), lines.alias("lines")).distinct()
    # A page counts itself once, under an empty digest, so one pass finds both counts.
    counted = (
        distinct.select(
            "site", F.explode(F.concat(F.array(F.unhex(F.lit(""))), F.coalesce("lines", F.array()))).alias("line")
        )
        .groupBy("site", "line")
        .agg(F.count(F.lit(1)).alias("pages"))
        .where(F.col("pages") >= min_pages)
    )
    counted = saved(counted, "site-lines")
    own = F.length("line") == 0
    totals = counted.where(own).select("site", F.col("pages").alias("site_pages"))
    return (
        counted.where(~own)
        .join(totals, "site")
        .where(F.col("pages") > ratio * F.col("site_pages"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, min_pages: int = 5
) -> DataFrame:
    """Replace ``text`` by its lines that are not boilerplate; add ``n_dropped_lines``.

    A line is compared without the white space around it; blank lines always stay. It
    is dropped when more than ``ratio`` of its site's distinct pages contain it and at
    least ``min_pages`` do. A line repeated inside one page counts once. A page of which
    only blank lines would be left keeps all of its text, and so do pages without a
    site; a null text stays null. All rows and other columns are kept,
    except that an older ``n_dropped_lines`` is replaced.
    """
    docs = docs.drop("n_dropped_lines", "_site", "_boilerplate", "_kept")
    listed = saved(boilerplate_lines(docs, site, text, ratio, min_pages), "boilerplate").select(
        F.col("site").alias("_site"), F.col("lines").alias("_boilerplate")
    )
    joined = docs.join(listed, F.col(site) == F.col("_site"), "left")
    kept = F.filter(F.split(F.col(text), "\n", -1), lambda line: ~F.array_contains("_boilerplate", _digest(line)))
    cleaned = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept)).withColumn(
        "_kept", F.when(F.exists("_kept", lambda line: F.btrim(line, F.lit(BLANKS)) != ""), F.col("_kept"))
    )
    n_lines = F.length(text) - F.length(F.replace(F.col(text), F.lit("\n"), F.lit(""))) + 1
    return (
        cleaned.withColumn("n_dropped_lines", F.coalesce(n_lines - F.size("_kept"), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("_kept").isNotNull(), F.array_join("_kept", "\n")).otherwise(F.col(text)))
        .drop("_site", "_boilerplate", "_kept")
        .select(*docs.columns, "n_dropped_lines")
    )
