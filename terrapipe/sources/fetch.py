"""Download a table of URLs into a table of (url, status, body, error).

Downloads run on the executors through ``mapInPandas``: the URL table is
deduplicated and spread over ``partitions`` tasks, which also caps the number
of requests in flight.  The transport is a plain function, so tests and
offline runs pass one that reads local files.

Every action and every task retry would repeat the requests, so callers land
the result once and work from that table.  ``fetch_into`` does so in slices and asks
only for what has not landed yet, so a job that stopped halfway goes on from there.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FETCHED = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("error", T.StringType()),
])

Transport = Callable[[str], tuple]


class UrllibTransport:
    """GET with a timeout; an HTTP error status is a failure with its status kept.

    ``schemes`` limits which URL schemes may be fetched; other URLs fail with
    an error and no request is made.
    """

    def __init__(self, timeout: float = 90.0, schemes: Iterable[str] = ("http", "https"),
                 user_agent: str = "Mozilla/5.0"):
        self.timeout = timeout
        self.schemes = tuple(schemes)
        self.user_agent = user_agent

    def __call__(self, url: str) -> tuple:
        try:
            scheme = urlparse(url).scheme
            if scheme not in self.schemes:
                return None, None, f"scheme not allowed: {scheme or '(none)'}"
            request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                return getattr(response, "status", 200) or 200, response.read(), None
        except urllib.error.HTTPError as err:
            return err.code, None, f"HTTPError {err.code}"
        except (HTTPException, OSError, ValueError) as err:
            return None, None, f"{type(err).__name__}: {err}"


class PatientTransport:
    """Repeats requests that a busy server refuses, after a pause that doubles each time.

    A host that refuses one request is left alone for the pause by all later requests
    of the same task as well.
    """

    BUSY = (429, 500, 502, 503, 504)

    def __init__(self, transport: Transport, tries: int = 4, pause: float = 2.0):
        self.transport, self.tries, self.pause = transport, tries, pause
        self._free_at: dict[str, float] = {}

    def __call__(self, url: str) -> tuple:
        host = urlparse(url).netloc
        for attempt in range(self.tries):
            time.sleep(max(0.0, self._free_at.get(host, 0.0) - time.monotonic()))
            answer = self.transport(url)
            if answer[0] not in self.BUSY:
                break
            self._free_at[host] = time.monotonic() + self.pause * 2**attempt
        return answer


def _fetch_batches(transport: Transport, url_col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch[url_col]:
                yield pd.DataFrame([(url, *transport(url))], columns=["url", "status", "body", "error"])

    return run


def fetch_urls(urls: DataFrame, transport: Transport | None = None, partitions: int | None = None,
               url_col: str = "url") -> DataFrame:
    """Fetch every distinct non-NULL URL of ``urls`` once; one result row per URL."""
    transport = transport or UrllibTransport()
    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    if partitions:
        distinct = distinct.repartition(partitions)
    return distinct.mapInPandas(_fetch_batches(transport, "url"), FETCHED)


def fetch_failures(fetched: DataFrame) -> DataFrame:
    """Fetches that failed: an error, or a status other than 200."""
    return fetched.where(F.col("error").isNotNull() | F.col("status").isNull() | (F.col("status") != 200))


def fetched_well(status: str = "status", error: str = "error") -> Column:
    """Whether a fetch brought a body: status 200 and no error."""
    return F.coalesce(F.col(status) == 200, F.lit(False)) & F.col(error).isNull()


def fetch_into(urls: DataFrame, path: str, transport: Transport | None = None, partitions: int | None = None,
               slices: int = 4) -> DataFrame:
    """One result row per distinct URL of ``urls``, fetching only what ``path`` does not hold yet.

    Results land in ``path`` after each of ``slices`` shares of the URLs.  Called again
    after a stop, or with more URLs, it asks for those that are missing or that failed.
    """
    spark = urls.sparkSession
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    # The table has to exist before it can be compared with.
    spark.createDataFrame([], FETCHED).write.mode("ignore").parquet(path)
    for part in range(slices):
        have = spark.read.schema(FETCHED).parquet(path).where(fetched_well()).select("url")
        share = wanted.where(F.pmod(F.xxhash64("url"), F.lit(slices)) == part)
        fetch_urls(share.join(have, "url", "left_anti"), transport, partitions).write.mode("append").parquet(path)
    landed = spark.read.schema(FETCHED).parquet(path).join(wanted, "url", "left_semi")
    good = landed.where(fetched_well())
    failed = landed.where(~fetched_well()).join(good.select("url"), "url", "left_anti")
    return good.unionByName(failed.groupBy("url").agg(
        F.max(F.struct("status", "body", "error")).alias("last")).select("url", "last.*"))
