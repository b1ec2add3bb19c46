"""Captures judged by dated lists, against a replay of the changes for each capture."""

import datetime as dt
import random
import re

from sluice.llm.url_filters import judge_captures

CHANGES = "list string, entry string, verdict string, action string, changed_at timestamp"
CAPTURES = "page_id long, url string, fetched_at timestamp, entry string"


def day(n):
    return None if n is None else dt.datetime(2025, 1, 1) + dt.timedelta(days=n)


def covers(entry, url):
    found = re.match(r"https?://([^/?#:]+)[^/?#]*([^?#]*)", url or "")
    if not found:
        return False
    host, path = found[1].lower(), "/".join(p for p in found[2].split("/") if p)
    if "/" in entry:
        return (host + "/" + path + "/").startswith(entry + "/")
    return host == entry or host.endswith("." + entry)


def replay(changes, url, at):
    state = {}
    for name, entry, verdict, action, when in sorted(changes, key=lambda c: (c[4], c[3], c[2])):
        if at is not None and when <= at:
            state[name, entry] = (verdict, action)
    active = [(len(entry), verdict == "block", entry, name) for (name, entry), (verdict, action) in state.items() if action == "add" and covers(entry, url)]
    best = max(active, default=None)
    return (best[2], best[3], not best[1]) if best else (None, None, True)


def test_lists_hold_at_fetch_time(spark):
    rng = random.Random(2)
    entries = ["example.com", "www.example.com", "example.com/news", "example.com/news/old", "org", "b.example.org"]
    changes = [(rng.choice(["spam", "own"]), rng.choice(entries), rng.choice(["block", "allow"]), rng.choice(["add", "add", "remove"]), day(rng.randrange(30))) for _ in range(40)]
    urls = ["http://example.com/news/old/1?x=/a", "https://WWW.Example.com/News", "https://example.com:80//news/", "http://a.b.example.org#top", "http://other.net/example.com",
            "http://notexample.com/", "no address", "", None, "http:///x"]
    captures = [(i, rng.choice(urls), day(rng.choice([None, *range(32)])), "own") for i in range(300)] + [(1, urls[0], day(5), None)] * 3
    found = judge_captures(spark.createDataFrame(captures, CAPTURES), spark.createDataFrame(changes, CHANGES)).collect()
    assert len(found) == len(captures)
    for r in found:
        assert (r.entry, r.list, r.kept) == replay(changes, r.url, r.fetched_at), r


def test_without_changes_all_is_kept(spark):
    captures = spark.createDataFrame([(1, "http://a.example/", day(1), None)], CAPTURES)
    assert judge_captures(captures, spark.createDataFrame([], CHANGES)).first().kept
    assert judge_captures(captures.limit(0), spark.createDataFrame([("s", "a.example", "block", "add", day(0))], CHANGES)).count() == 0
