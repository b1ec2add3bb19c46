"""Live series API reader: every page of a route, fetched on the executors.

``spark.read.format("series_api")`` returns landed pages in the same shape as
the stored page table (``SERIES_PAYLOADS``): one row per requested page with
its HTTP status and body text. Validation, unwrapping and loading then run on
those rows exactly as they do on stored pages, so a live read and a replay of
landed pages go through one code path.

Planning asks the API once for the row total of the request (one row long),
then makes one input partition per page. Each executor task fetches its page
with a timeout and bounded retries; a page that still fails is landed with
its status (NULL when nothing answered) so that the quarantine step records
it, unless ``on_error=raise``.

``fetch_listings`` reads many routes or start dates at once: requests are rows, each is
answered in a task of its own, and the pages go to a table before anything reads them. The
first page tells how many there are, so no request serves the total alone. What answers
is a function, over the network or from recorded replies.

Pages are requested sorted by period and then the observation key, oldest
first. Rows published while the pages are being fetched then land after the
planned total instead of shifting earlier offsets, so no page skips rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sluice.schemas import FEEDS, SERIES_KEY, SERIES_PAYLOADS
from sluice.sources.payloads import array_at, parse_json

# Statuses worth asking again: rate limiting and server-side failures.
RETRY_STATUSES = {429, 500, 502, 503, 504}

# A transport takes (url, timeout seconds) and returns (status, body text).
Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET a URL; HTTP error statuses are returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def page_url(base_url: str, route: str, params: dict[str, str]) -> str:
    return f"{base_url.rstrip('/')}/{route.strip('/')}/data/?{urllib.parse.urlencode(params)}"


def request_params(api_key: str, start: str, frequency: str, offset: int, length: int,
                   descending: bool = False) -> dict[str, str]:
    """Query parameters of one page: the value measure from ``start``, sorted by period and key."""
    direction = "desc" if descending else "asc"
    params = {"frequency": frequency, "data[0]": "value", "start": start}
    if api_key:
        params["api_key"] = api_key
    for i, col in enumerate(["period"] + [k for k in SERIES_KEY if k != "period"]):
        params[f"sort[{i}][column]"] = col
        params[f"sort[{i}][direction]"] = direction
    params["offset"] = str(offset)
    params["length"] = str(length)
    return params


def page_offsets(total: int, page_size: int, max_rows: int | None = None) -> list[tuple[int, int]]:
    """(offset, length) of every page needed for ``total`` rows, optionally capped."""
    wanted = total if max_rows is None else min(total, max_rows)
    pages = math.ceil(wanted / page_size) if wanted > 0 else 0
    return [(i * page_size, min(page_size, wanted - i * page_size)) for i in range(pages)]


def fetch_id(route: str, start: str, offset: int, fetched_at: dt.datetime) -> int:
    """A stable 63-bit id of one page request, equal across retries of the same read."""
    text = f"{route}|{start}|{offset}|{fetched_at.isoformat()}".encode()
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "big") & (2**63 - 1)


def is_usable(status: int | None, body: str | None) -> bool:
    """Whether a reply delivers a page: status 200, and JSON with an array at response.data."""
    if status != 200 or body is None:
        return False
    try:
        return array_at(parse_json(body), "response.data") is not None
    except ValueError:
        return False


def is_final(status: int | None, body: str | None) -> bool:
    """Whether asking again is pointless: the page is there, or the request itself is at fault."""
    return is_usable(status, body) or status is not None and status != 200 and status not in RETRY_STATUSES


def fetch_with_retries(transport: Transport, url: str, timeout: float, retries: int,
                       retry_wait: float, done: Callable[[int | None, str | None], bool] | None = None) -> tuple[int | None, str | None]:
    """One page: the final (status, body); (None, None) when nothing ever answered.

    ``done`` says which replies end the retries: by default, any but a passing failure.
    """
    status, body = None, None
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(retry_wait * 2 ** (attempt - 1))
        try:
            status, body = transport(url, timeout)
        except (OSError, TimeoutError):
            status, body = None, None
            continue
        if done(status, body) if done else status not in RETRY_STATUSES:
            break
    return status, body


class SeriesPage(InputPartition):
    def __init__(self, offset: int, length: int):
        self.offset = offset
        self.length = length


class SeriesApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport):
        self.transport = transport
        self.base_url = options["base_url"]
        self.route = options["route"]
        self.start = options.get("start", "2000-01-01")
        self.frequency = options.get("frequency", "weekly")
        self.api_key = options.get("api_key", "")
        self.page_size = int(options.get("page_size", "5000"))
        self.max_rows = int(options["max_rows"]) if options.get("max_rows") else None
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "3"))
        self.retry_wait = float(options.get("retry_wait", "5"))
        self.descending = options.get("sort", "asc") == "desc"
        self.on_error = options.get("on_error", "land")
        # One load time for every page of the read, taken once while planning.
        at = options.get("fetched_at")
        self.fetched_at = (dt.datetime.fromisoformat(at) if at
                           else dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0))

    def _url(self, offset: int, length: int) -> str:
        params = request_params(self.api_key, self.start, self.frequency, offset, length, self.descending)
        return page_url(self.base_url, self.route, params)

    def partitions(self) -> list[SeriesPage]:
        status, body = fetch_with_retries(self.transport, self._url(0, 1), self.timeout,
                                          self.retries, self.retry_wait)
        if status != 200 or body is None:
            raise RuntimeError(f"series API total request for {self.route} failed with status {status}")
        total = int(json.loads(body)["response"]["total"])
        return [SeriesPage(o, n) for o, n in page_offsets(total, self.page_size, self.max_rows)]

    def read(self, partition: SeriesPage) -> Iterator[tuple]:
        status, body = fetch_with_retries(self.transport, self._url(partition.offset, partition.length),
                                          self.timeout, self.retries, self.retry_wait, is_final)
        if status != 200 and self.on_error == "raise":
            raise RuntimeError(f"series API page at offset {partition.offset} failed with status {status}")
        yield (fetch_id(self.route, self.start, partition.offset, self.fetched_at), self.route,
               self.fetched_at, self.start, partition.offset, status, body)


class SeriesApiDataSource(DataSource):
    """``spark.read.format("series_api")``; subclasses may replace ``transport``."""

    transport: Transport = staticmethod(http_get)

    @classmethod
    def name(cls) -> str:
        return "series_api"

    def schema(self):
        return SERIES_PAYLOADS

    def reader(self, schema) -> SeriesApiReader:
        return SeriesApiReader(dict(self.options), type(self).transport)


def read_series_api(spark: SparkSession, base_url: str, route: str, start: str, api_key: str = "",
                    source: type[SeriesApiDataSource] = SeriesApiDataSource, **options) -> DataFrame:
    """Landed pages of one route from ``start``: every page unless ``max_rows`` caps it."""
    spark.dataSource.register(source)
    opts = {"base_url": base_url, "route": route, "start": start, "api_key": api_key,
            **{k: str(v) for k, v in options.items()}}
    return spark.read.format(source.name()).options(**opts).load()


# Many listings at once -------------------------------------------------------

#: A listing is one read of a route from a start date.
LISTING = ["listing_id", "route", "request_start"]

#: Answers (request, attempt from 0) with (status, body, time); the request is a row as a dict.
Ask = Callable[[dict, int], tuple[int | None, str | None, dt.datetime | None]]

PAGE_SCHEMA = ("listing_id long, route string, request_start string, request_offset long, attempts int, fetch_id long, "
               "fetched_at timestamp_ntz, http_status int, body string, total long")

#: Requests are spread over at most so many tasks.
MOST_TASKS = 10_000


def over_network(base_url: str, api_key: str = "", timeout: float = 30.0, frequency: str = "weekly", transport: Transport = http_get) -> Ask:
    """Answers that come from the API itself."""
    def ask(request: dict, attempt: int):
        params = request_params(api_key, request["request_start"], frequency, request["request_offset"], request["page_length"])
        try:
            status, body = transport(page_url(base_url, request["route"], params), timeout)
        except (OSError, TimeoutError):
            status, body = None, None
        return status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return ask


def recorded(request: dict, attempt: int):
    """Answers from the request's own ``replies``, in their order."""
    replies = request["replies"] or []
    return tuple(replies[attempt].values()) if attempt < len(replies) else (None, None, None)


def with_replies(replies: DataFrame, most: int = 4) -> Callable[[DataFrame], DataFrame]:
    """Gives each request the first ``most`` recorded replies to it, for ``recorded``."""
    request = [*LISTING, "request_offset"]
    first = replies.withColumn("place", F.row_number().over(Window.partitionBy(*request).orderBy("reply_id"))).where(F.col("place") <= most)
    lists = first.groupBy(*request).agg(F.sort_array(F.collect_list(F.struct("place", "http_status", "body", "replied_at"))).alias("replies"))
    lists = lists.withColumn("replies", F.transform("replies", lambda r: r.dropFields("place")))
    return lambda requests: requests.join(lists, request, "left")


def request_pages(requests: DataFrame, ask: Ask, retries: int = 3, retry_wait: float = 5.0) -> DataFrame:
    """One landed page for each request: the first usable answer, or else the last one.

    ``attempts`` is the place of the usable answer, NULL without one; ``total`` is the listing's
    size as the answer states it. Waiting times double from one retry to the next.
    """
    def fetch(request: dict) -> dict:
        status, body, at, attempts = None, None, None, None
        for attempt in range(retries + 1):
            if attempt and retry_wait:
                time.sleep(retry_wait * 2 ** (attempt - 1))
            status, body, at = ask(request, attempt)
            if is_usable(status, body):
                attempts = attempt + 1
                break
        total = parse_json(body)["response"].get("total") if attempts else None
        page = {name: request[name] for name in [*LISTING, "request_offset"]}
        key = f"{request['listing_id']}|{request['request_start']}"
        return page | {"attempts": attempts, "fetch_id": fetch_id(request["route"], key, request["request_offset"], at or dt.datetime.min), "fetched_at": at,
                       "http_status": status, "body": body, "total": int(total) if str(total or "").isdecimal() else None}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pylist([fetch(batch.slice(i, 1).to_pylist()[0])], PAGE_ARROW)

    return requests.mapInArrow(run, PAGE_SCHEMA)


PAGE_ARROW = pa.schema([
    ("listing_id", pa.int64()), ("route", pa.string()), ("request_start", pa.string()), ("request_offset", pa.int64()), ("attempts", pa.int32()),
    ("fetch_id", pa.int64()), ("fetched_at", pa.timestamp("us")), ("http_status", pa.int32()), ("body", pa.string()), ("total", pa.int64())])


def fetch_listings(listings: DataFrame, ask: Ask, store: Callable[[DataFrame, str], DataFrame],
                   prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests, **retrying) -> DataFrame:
    """Every page of each listing, each fetched once and stored before it is read.

    ``store(pages, name)`` writes landed pages and returns them as stored. ``prepare`` may add
    columns to the requests that ``ask`` needs. A listing whose first page has no usable
    answer has that page only.
    """
    length = F.lit(50)
    for feed in FEEDS.values():
        length = F.when(F.col("route") == feed["route"], feed["page_length"]).otherwise(length)

    def fetched(requests: DataFrame, name: str) -> DataFrame:
        requests = requests.withColumn("page_length", length)
        tasks = min(max(requests.count(), 1), MOST_TASKS)
        return store(request_pages(prepare(requests).repartition(tasks), ask, **retrying), name)

    first = fetched(listings.select(*LISTING).distinct().withColumn("request_offset", F.lit(0).cast("long")), "first")
    more = first.where(F.col("total") > length).select(*LISTING, F.explode(F.sequence(length.cast("long"), F.col("total") - 1, length.cast("long"))).alias("request_offset"))
    return first.unionByName(fetched(more, "more"))
