"""Fetchers that download the pages for a DataFrame of URLs."""

import string
import time
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Protocol
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from threadscope.functions.urls import url_domain
from threadscope.workspace import materialize

# Downloads that take longer than this are aborted.
TIME_LIMIT_SECONDS = 10

_RESPONSE_SCHEMA = pa.schema(
    {"url": pa.string(), "timed_out": pa.bool_(), "html": pa.string()}
)
_READ_BYTES = 1 << 16

# Socket timeout for unresponsive servers, used when the download has no overall time limit.
_SOCKET_TIMEOUT_SECONDS = 300


class Fetcher(Protocol):
    def __call__(self, urls: DataFrame, time_limit: float | None) -> DataFrame:
        """Fetch distinct ``url`` values and return at most one row each: ``url``, ``timed_out`` and ``html``.

        A failed download has null html or no row. ``time_limit`` is in seconds; None disables the limit.
        """


def exceeds_time_limit(seconds: float | None) -> Column:
    """Check whether a recorded fetch attempt exceeded the time limit. False if its duration is unknown."""
    return (
        lit(False)
        if seconds is None
        else coalesce("elapsed_ms", lit(0)) > seconds * 1000
    )


@dataclass(frozen=True)
class RecordedFetcher:
    """Replays recorded fetch attempts, such as a crawl, using the attempt with the lowest ``fetch_id`` per URL."""

    attempts: DataFrame

    def __call__(self, urls: DataFrame, time_limit: float | None) -> DataFrame:
        # Select attempts by ID first, so the page content is joined only once, on a unique key.
        first_ids = (
            self.attempts.groupBy("url")
            .agg(F.min("fetch_id").alias("fetch_id"))
            .join(urls, "url", "left_semi")
        )
        responses = self.attempts.join(
            materialize(first_ids.select("fetch_id")), "fetch_id", "left_semi"
        )
        return responses.select(
            "url", exceeds_time_limit(time_limit).alias("timed_out"), "html"
        )


def to_ascii_url(url: str) -> str:
    """IDNA-encode the host and percent-encode spaces and non-ASCII characters, preserving existing escapes."""
    parts = urlsplit(url)
    return quote(
        parts._replace(netloc=parts.netloc.encode("idna").decode()).geturl(),
        safe=string.punctuation,
    )


def http_get(url: str, time_limit: float | None) -> str:
    """Download one page as text, raising TimeoutError if the time limit is exceeded."""
    start_time, chunks = time.monotonic(), []
    request = urllib.request.Request(
        to_ascii_url(url), headers={"User-Agent": "threadscope"}
    )
    with urllib.request.urlopen(
        request, timeout=time_limit or _SOCKET_TIMEOUT_SECONDS
    ) as response:
        while chunk := response.read1(_READ_BYTES):
            chunks.append(chunk)
            if time_limit is not None and time.monotonic() - start_time > time_limit:
                raise TimeoutError(url)
        return b"".join(chunks).decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )


@dataclass(frozen=True)
class HttpFetcher:
    """Downloads pages on the executors, with at most ``tasks * threads`` concurrent requests.

    Each domain's URLs are spread over at most ``tasks_per_domain`` tasks to avoid overloading the site.
    """

    tasks: int = 64
    tasks_per_domain: int = 8
    threads: int = 8
    get: Callable[[str, float | None], str] = http_get

    def __call__(self, urls: DataFrame, time_limit: float | None) -> DataFrame:
        get, threads = self.get, self.threads

        def fetch_url(url: str) -> dict:
            try:
                return {"url": url, "timed_out": False, "html": get(url, time_limit)}
            except Exception as error:
                # Catch broadly: requests can fail in many ways, and one failure must not abort the other downloads.
                cause = getattr(error, "reason", error)
                return {
                    "url": url,
                    "timed_out": isinstance(cause, TimeoutError),
                    "html": None,
                }

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(threads) as pool:
                for batch in batches:
                    for start in range(0, len(batch), 16 * threads):
                        responses = pool.map(
                            fetch_url,
                            batch["url"].slice(start, 16 * threads).to_pylist(),
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(responses), _RESPONSE_SCHEMA
                        )

        salt = pmod(F.hash("url"), lit(self.tasks_per_domain))
        partitioned_urls = urls.select("url").repartition(
            self.tasks, url_domain(col("url")), salt
        )
        return partitioned_urls.mapInArrow(
            fetch_partition, "url string, timed_out boolean, html string"
        )
