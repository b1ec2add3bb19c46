"""Captured pages judged by the URL lists that were in force when they were fetched.

Lists change: an entry is added one day and removed another. Its dated changes become
validity intervals, and an as-of join gives every capture the entries that were active at
its fetch time. A capture fetched before its host was listed is not judged by hindsight.

An entry is a domain, which covers its subdomains (``example.com``), or a host with a path,
which covers everything below (``www.example.com/news``). Everything is built from column
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.columns import let


def url_host(url: Column) -> Column:
    """The host in lower case, without user, port and a final dot; empty where there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1))


def url_keys(url: Column, deepest: int) -> Column:
    """Every entry that could cover a URL: its domain suffixes, and host and path down to ``deepest`` parts."""
    path = F.regexp_extract(url, r"^\s*[^:/]*://[^/?#]*([^?#\s]*)", 1)
    below = F.slice(F.array_remove(F.split(path, "/"), ""), 1, deepest)

    def domains(labels: Column) -> Column:
        return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))

    def pages(parts: Column) -> Column:
        return F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))

    def keys(host: Column) -> Column:
        return F.when(host != "", F.array_union(let(F.split(host, r"\."), domains), let(F.concat(F.array(host), below), pages)))

    return let(url_host(url), keys)


def validity_intervals(changes: DataFrame) -> DataFrame:
    """When each entry was in force: list, entry, verdict, valid_from and valid_to (null: still).

    ``changes`` has list, entry, verdict (``block`` or ``allow``), action (``add`` or
    ``remove``) and changed_at. An entry holds from an addition to its next change. Of an
    addition and a removal at the same time the removal counts. Changes without an entry
    or a time are ignored.
    """
    entry = F.rtrim(F.col("entry"), F.lit("/. "))
    host = F.substring_index(entry, "/", 1)
    dated = changes.where("entry is not null and changed_at is not null").select(
        "list", F.concat(F.lower(host), F.substring(entry, F.length(host) + 1, F.length(entry))).alias("entry"), "verdict", "action", "changed_at")
    order = Window.partitionBy("list", "entry").orderBy("changed_at", "action", "verdict")
    return (dated.withColumn("valid_to", F.lead("changed_at").over(order)).where("action = 'add'")
            .select("list", "entry", "verdict", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """All columns of ``captures`` (with url and fetched_at), and what the lists said at fetch time.

    Added columns: entry and list (the most specific active entry, and the list that it
    stands on; null if none applied) and kept (false if that entry blocks). Of entries
    equally specific a blocking one decides. Existing columns of these names are replaced.

    A capture without a fetch time, or whose URL has no host, is covered by no entry and
    kept. Repeated rows are each returned.
    """
    captures = captures.drop("entry", "list", "kept")
    entries = validity_intervals(changes)
    deepest = entries.agg(F.max(F.size(F.split("entry", "/")) - 1)).first()[0] or 0
    fetched = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    active = fetched.withColumn("entry", F.explode(url_keys(F.col("url"), deepest))).join(entries, "entry").where(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    decisive = F.max(F.struct(F.length("entry"), (F.col("verdict") == "block").alias("blocks"), "entry", "list"))
    decided = active.groupBy("url", "fetched_at").agg(decisive.alias("by")).select("url", "fetched_at", "by.entry", "by.list", "by.blocks")
    return (captures.join(decided, ["url", "fetched_at"], "left")
            .select(*(captures[c] for c in captures.columns), "entry", "list", (~F.coalesce("blocks", F.lit(False))).alias("kept")))
