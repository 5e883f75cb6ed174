"""URL filtering against dated lists, as of the moment each page was fetched.

List entries are events: a domain, host or path prefix is put on a list or taken off at
some time. They become intervals of validity, and each capture is joined with the
intervals that were open when it was fetched. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The host in lower case, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def url_keys(url: Column) -> Column:
    """What an entry may name to cover a URL: its host, each domain above it, and the
    host with each leading part of its path."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[^/]+//[^/?#]+/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(0), F.size(parts)), lambda i: i > 0),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, prefixes)))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each pattern stood on a list: ``pattern``, ``list_name``,
    ``valid_from`` and ``valid_to`` (exclusive, null while it still stands).

    ``entries`` has ``pattern``, ``list_name``, ``changed_at`` and ``listed``. Case counts
    in the path of a pattern, as in a URL's, but not in its host. Of several events at one moment a listing wins. Events with a null in any of them are left out,
    and repeated ones change nothing.
    """
    pattern = F.rtrim(F.trim("pattern"), F.lit("/"))
    host = F.substring_index(pattern, "/", 1)
    events = (
        entries.dropna(subset=["pattern", "list_name", "changed_at", "listed"])
        .groupBy(F.concat(F.lower(host), F.substr(pattern, F.length(host) + 1)).alias("pattern"), "list_name", "changed_at").agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("pattern", "list_name").orderBy("changed_at")
    turns = events.withColumn("before", F.lag("listed", 1, False).over(history)).where(F.col("listed") != F.col("before"))
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed")
        .select("pattern", "list_name", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the entries active when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. Returns ``page_id``, ``url``,
    ``fetched_at``, ``lists`` (sorted names of the lists that covered the URL then) and
    ``blocked`` (whether there is any) for every row; other columns are not used. A URL
    without a host and a capture without a time are covered by nothing. Equal captures
    keep a row each.
    """
    # A capture is known by its URL and time alone, so that copies are judged once.
    distinct = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    asked = distinct.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("pattern"))
    active = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(validity(entries), "pattern").where(active)
    lists = hits.groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
    return captures.select("page_id", "url", "fetched_at").join(lists, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        F.col("lists").isNotNull().alias("blocked"),
    )
