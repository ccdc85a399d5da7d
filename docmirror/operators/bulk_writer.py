"""Send bulk payload rows to a bulk endpoint in bounded chunks, from the executors.

``mapInPandas`` runs the writer once per partition: rows are buffered into
chunks of at most ``max_docs`` documents and ``max_bytes`` bytes (an action
and its document always travel together), and each chunk is sent through a
transport.  Connection errors and timeouts are retried with exponentially
growing, jittered waits until ``retry_budget`` seconds have passed; then the
task fails and Spark's task retry takes over.  One response row per chunk
comes back, so the replies can be analysed like any other table.
"""

from __future__ import annotations

import datetime as dt
import random
import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

RESPONSE_SCHEMA = ("partition int, chunk int, docs int, bytes long, attempts int, "
                   "sent_at timestamp, body string")

RETRYABLE = (ConnectionError, TimeoutError)


@dataclass
class Backoff:
    """Jittered exponential waits: ``base * 2**n`` capped at ``cap``, scaled by 0.5..1."""

    base: float = 0.5
    cap: float = 30.0
    budget: float = 300.0

    def wait(self, attempt: int, rng: random.Random) -> float:
        return min(self.cap, self.base * (2 ** attempt)) * rng.uniform(0.5, 1.0)


def send_with_retry(send: Callable[[str], str], body: str, backoff: Backoff,
                    sleep: Callable[[float], None] = time.sleep,
                    clock: Callable[[], float] = time.monotonic,
                    rng: random.Random | None = None) -> tuple[str, int]:
    """Send ``body``; retry connection errors and timeouts within the budget.

    Returns ``(reply, attempts)``; re-raises once the next wait would pass the
    budget.
    """
    rng = rng or random.Random()
    start = clock()
    attempt = 0
    while True:
        attempt += 1
        try:
            return send(body), attempt
        except RETRYABLE:
            pause = backoff.wait(attempt - 1, rng)
            if clock() - start + pause > backoff.budget:
                raise
            sleep(pause)


class HttpTransport:
    """POST newline-delimited bulk bodies to ``<endpoint>/_bulk``.

    An HTTP error status is an answer, not a lost connection: it is raised as it is.
    """

    def __init__(self, endpoint: str, timeout: float = 30.0):
        self.url = endpoint.rstrip("/") + "/_bulk"
        self.timeout = timeout

    def __call__(self, body: str) -> str:
        req = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.read().decode("utf-8")
        except OSError as e:
            if isinstance(e, (TimeoutError, urllib.error.HTTPError)):
                raise
            raise ConnectionError(str(e)) from e


def _chunks(pdfs: Iterator[pd.DataFrame], max_docs: int, max_bytes: int):
    buf, size = [], 0
    for pdf in pdfs:
        for payload in pdf["payload"]:
            n = len(payload.encode("utf-8")) + 1
            if buf and (len(buf) >= max_docs or size + n > max_bytes):
                yield buf, size
                buf, size = [], 0
            buf.append(payload)
            size += n
    if buf:
        yield buf, size


def bulk_bodies(payload: DataFrame, max_docs: int = 100, max_bytes: int = 10 * 1024 * 1024) -> DataFrame:
    """The bodies that :func:`bulk_write` would send, one row per chunk, for a later delivery."""

    def run(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        for i, (chunk, size) in enumerate(_chunks(pdfs, max_docs, max_bytes)):
            yield pd.DataFrame([(part, i, len(chunk), size, "\n".join(chunk) + "\n")],
                               columns=["partition", "chunk", "docs", "bytes", "payload"])

    return payload.select("payload").mapInPandas(run, "partition int, chunk int, docs int, bytes long, payload string")


def bulk_write(payload: DataFrame, transport_factory: Callable[[], Callable[[str], str]],
               max_docs: int = 100, max_bytes: int = 10 * 1024 * 1024,
               backoff: Backoff | None = None) -> DataFrame:
    """Send ``payload`` rows (column ``payload``: action + document) in bounded chunks.

    ``transport_factory`` is called once per task to build the transport
    (connections are not shipped from the driver).  Returns one row per chunk.
    """
    backoff = backoff or Backoff()

    def run(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        send = transport_factory()
        rows = []
        for i, (chunk, size) in enumerate(_chunks(pdfs, max_docs, max_bytes)):
            body = "\n".join(chunk) + "\n"
            reply, attempts = send_with_retry(send, body, backoff)
            rows.append((part, i, len(chunk), size, attempts,
                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), reply))
        yield pd.DataFrame(rows, columns=["partition", "chunk", "docs", "bytes", "attempts",
                                          "sent_at", "body"])

    return payload.select("payload").mapInPandas(run, RESPONSE_SCHEMA)
