"""Fetch feeds: send requests to a transport, and send those that fail again a bounded number of times.

A transport answers a table of requests for one attempt, so each attempt is one
distributed job over the requests that still need it:

* :func:`over_http` sends them over the network from the executors;
* :func:`from_recordings` replays recorded answers, for tests and for repeating a past run.

An answer with status 200 settles a request, whatever its body: judging bodies is left to
:mod:`feedyard.sources.responses`. Answers are stored before the next attempt, so
a request is not sent again when its answer is read twice.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.session import new_work_dir

RETRIES = 2
REQUEST_COLUMNS = ("request_id", "feed", "feed_url", "logical_date")
ANSWER_SCHEMA = "request_id bigint, received_at timestamp_ntz, status_code int, body string"
# Stands for the status of a request that got no answer.
NO_ANSWER = 599
# Answers handed to Spark at a time; a station status body has about 100 kB.
ANSWERS_AT_ONCE = 64

#: Answers the given requests at the given attempt (1 for the first): rows of ``ANSWER_SCHEMA``, at most one a request.
Transport = Callable[[DataFrame, int], DataFrame]
Get = Callable[[str], tuple[int, str | None]]


def http_get(timeout_s: float = 30.0, api_key: str | None = None, key_param: str = "appid") -> Get:
    """Read a URL; the API key is added only here and never stored in rows or logs."""

    def get(url: str) -> tuple[int, str | None]:
        target = url
        if api_key:
            sep = "&" if urllib.parse.urlparse(url).query else "?"
            target = f"{url}{sep}{key_param}={urllib.parse.quote(api_key)}"
        try:
            with urllib.request.urlopen(target, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError:
            return NO_ANSWER, None

    return get


def over_http(get: Get | None = None, retry_delay_s: float = 300.0) -> Transport:
    """Send requests with ``get`` from the executors, waiting before every repeated attempt."""
    get = get or http_get()

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), ANSWERS_AT_ONCE):
                rows = []
                for request_id, url in batch.iloc[start:start + ANSWERS_AT_ONCE].itertuples(index=False):
                    status, body = get(url)
                    rows.append((request_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), status, body))
                yield pd.DataFrame(rows, columns=["request_id", "received_at", "status_code", "body"])

    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        if attempt > 1:
            time.sleep(retry_delay_s)
        return requests.select("request_id", "feed_url").mapInPandas(send, ANSWER_SCHEMA)

    return transport


def from_recordings(recorded: DataFrame) -> Transport:
    """Replay answers recorded by ``request_id`` and ``attempt``; an attempt without a recording gets no answer."""

    def transport(requests: DataFrame, attempt: int) -> DataFrame:
        answers = recorded.where(F.col("attempt") == attempt).select("request_id", "received_at", "status_code", "body")
        return requests.select("request_id").join(answers.dropDuplicates(["request_id"]), "request_id")

    return transport


def fetch_feeds(requests: DataFrame, transport: Transport, retries: int = RETRIES) -> DataFrame:
    """The final answer to every distinct request, in the layout of feed responses plus ``attempts``.

    A request is sent once, and up to ``retries`` times more until its status is 200. If it
    never is, the last attempt's answer stands; without one, the status is ``NO_ANSWER``.
    """
    spark = requests.sparkSession
    folder = new_work_dir(spark, "fetched")
    pending = requests.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])
    settled = []
    for attempt in range(1, retries + 2):
        path = f"{folder}/attempt-{attempt}"
        answered = pending.join(transport(pending, attempt), "request_id", "left").withColumns({
            "status_code": F.coalesce("status_code", F.lit(NO_ANSWER)), "attempts": F.lit(attempt)})
        answered.write.parquet(path)
        answered = spark.read.schema(answered.schema).parquet(path)
        last = attempt == retries + 1
        settled.append(answered if last else answered.where("status_code = 200"))
        pending = answered.where("status_code != 200").select(*REQUEST_COLUMNS)
    return reduce(DataFrame.unionByName, settled).select(
        F.col("request_id").alias("response_id"), "feed", "feed_url", F.col("logical_date").cast("string").alias("logical_date"),
        "received_at", "status_code", "body", "attempts")
