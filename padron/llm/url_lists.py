"""Filtering of page captures by URL lists as they stood when each page was fetched.

List entries are dated: an entry adds a site or a path to a list or takes it
off again. They become intervals in which a key is listed; every capture is
then judged by the intervals that hold at its fetch time (an as-of join), so a
site that was listed later, or no longer, does not lose its pages.

A key is a host, which also covers its subdomains, or a host with the start of
a path, cut at slashes. Case matters in paths, not in hosts. Intervals are split at the borders of fixed time steps
and joined on (key, step): a key that changes often, or a host with very many
captures, is spread over its steps, and Spark may split each further.

Input with odd rows: captures without URL, host or fetch time match nothing
and are kept; entries without key or date are ignored; repeated entries count
once; of an addition and a removal at the same moment the removal holds. Extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_DAYS = 30


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and a final dot; null if there is none."""
    host = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    host = F.lower(F.regexp_replace(host, r"\.$", ""))
    return F.when(host != "", host)


def url_keys(url: Column) -> Column:
    """All keys that cover a URL: its host and parent domains, and the host with each start of the path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^\s*[^/?#]*//[^/?#]*(/[^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.when(F.size(parts) > 0, F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i), "/"))))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, F.coalesce(paths, F.array().cast("array<string>")))))


def _entry_key(key: Column) -> Column:
    host = F.substring_index(key, "/", 1)
    return F.concat(F.lower(host), F.substring(key, F.length(host) + 1, F.length(key)))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """(list, key, since, until) from dated entries (list, key, at, added); ``until`` is null while listed."""
    moments = (entries.where("key is not null and at is not null and added is not null")
               .groupBy("list", _entry_key(F.col("key")).alias("key"), "at").agg(F.min("added").alias("added")))
    order = Window.partitionBy("list", "key").orderBy("at")
    changes = moments.withColumn("before", F.lag("added", 1, False).over(order)).where("added != before")
    return (changes.withColumn("until", F.lead("at").over(order)).where("added")
            .select("list", "key", F.col("at").alias("since"), "until"))


def match_url_lists(captures: DataFrame, entries: DataFrame, *, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at", step_days: int = STEP_DAYS) -> DataFrame:
    """One row per capture: id, url, fetched_at, host, the ``lists`` that held it then and the ``keys`` that matched."""
    pages = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(time_col).alias("fetched_at"),
                            url_host(F.col(url_col)).alias("host"))

    def step(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / (step_days * 86_400))

    last = captures.agg(F.max(time_col).alias("last"))
    intervals = listed_intervals(entries).crossJoin(F.broadcast(last)).where("since <= last")  # one row
    intervals = intervals.withColumn("step", F.explode(F.sequence(
        step("since"), step(F.least(F.coalesce("until", "last"), F.col("last")))))).drop("last")
    keyed = pages.where("fetched_at is not null").select(
        "page_id", "url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("key"), step("fetched_at").alias("step"))
    found = (keyed.join(intervals, ["key", "step"]).where("since <= fetched_at and (until is null or fetched_at < until)")
             .groupBy("page_id", "url", "fetched_at")
             .agg(F.sort_array(F.collect_set("list")).alias("lists"), F.sort_array(F.collect_set("key")).alias("keys")))
    none = F.array().cast("array<string>")
    return pages.join(found, ["page_id", "url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", "host", F.coalesce("lists", none).alias("lists"), F.coalesce("keys", none).alias("keys"))
