"""URL filtering against lists that change over time.

Dated entries of a list become validity intervals. An as-of join then holds
each captured URL against the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidscope.llm.storage import saved

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def validity(entries: DataFrame) -> DataFrame:
    """(list, pattern, valid_from, valid_to) of the times when entries were active; valid_to is null while they still are.

    ``entries`` has list, pattern, changed_at and active. Each row holds until the
    next one of its list and pattern; of several at the same time an active one
    wins. Rows with a null in any of these columns are no entries.
    """
    changes = (
        entries.select("list", F.lower("pattern").alias("pattern"), "changed_at", "active")
        .dropna()
        .groupBy("list", "pattern", "changed_at")
        .agg(F.max("active").alias("active"))
    )
    following = F.lead("changed_at").over(Window.partitionBy("list", "pattern").orderBy("changed_at"))
    return (
        changes.withColumn("valid_to", following)
        .where("active")
        .select("list", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def url_patterns(url: Column) -> Column:
    """Everything that can list a URL: its host and parent domains, and its host with each leading part of the path."""
    host = F.lower(F.rtrim(F.regexp_extract(url, HOST, 1), F.lit(".")))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    steps = F.filter(F.split(F.lower(F.regexp_extract(url, PATH, 1)), "/"), lambda step: step != "")
    paths = F.when(
        F.size(steps) > 0,
        F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.concat_ws("/", F.slice(steps, F.lit(1), i)))),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(host != "", F.array_distinct(F.concat(parents, paths))).otherwise(F.array().cast("array<string>"))


def check_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Which captures were listed at the time they were fetched.

    ``captures`` has page_id, url and fetched_at; ``entries`` is as in
    ``validity``. A pattern is a domain, which covers its subdomains, or a host
    with the start of a path. Returns a row for each row of ``captures``: page_id,
    url, fetched_at, listed and lists (sorted names). A null or odd URL and a null
    time are listed nowhere. Other columns are ignored.
    """
    rows = saved(captures.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "fetched_at"))
    asked = rows.select("row", "fetched_at", F.explode(url_patterns(F.col("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (
        asked.join(validity(entries), "pattern").where(active).groupBy("row").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    )
    return rows.join(found, "row", "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("listed"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
