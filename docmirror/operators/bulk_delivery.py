"""Deliver documents through a bulk endpoint until every one is written or finally refused.

A bulk call is answered item by item.  Refusals for lack of capacity (status
429) pass, so those documents alone are sent again after a wait; any other error
is final.  All of this happens inside the task that holds the documents: one
stage sends everything, and a lost executor only means that its documents are
sent once more, which replaces them by themselves.
"""

from __future__ import annotations

import json
import random
import time
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmirror.functions.ids import packed_key, uuid_key
from docmirror.operators.bulk import CHUNK_SIZE, reply_items
from docmirror.operators.bulk_writer import Backoff, HttpTransport, send_with_retry
from docmirror.session import staged

OUTCOME = "_index string, _id string, attempts int, written boolean, status int, error_type string"

#: A bulk transport: gets the body and the rows it was made from, returns the reply text.
Transport = Callable[[str, list[dict]], str]

BUSY = 429


def http_transport(endpoint: str, timeout: float = 30.0) -> Callable[[], Transport]:
    """Makes transports that post to ``endpoint``."""
    def make() -> Transport:
        post = HttpTransport(endpoint, timeout)
        return lambda body, rows: post(body)
    return make


def item_errors(reply: str, sent: int) -> list[tuple[int | None, str | None] | None]:
    """Per item of a reply its error as (status, type), or None when it was accepted.

    A reply that does not account for every document sent is an error: nothing
    would tell which of them were written.
    """
    items = json.loads(reply).get("items") or []
    if len(items) != sent:
        raise ValueError(f"the reply has {len(items)} items for {sent} documents")
    results = [next(iter(item.values())) for item in items]
    return [(r.get("status"), r["error"].get("type")) if isinstance(r.get("error"), dict) else None for r in results]


def _chunks(frames: Iterator[pd.DataFrame], max_docs: int, max_bytes: int) -> Iterator[list[dict]]:
    chunk, size = [], 0
    for frame in frames:
        for row in frame.to_dict("records"):
            n = len(row["payload"].encode()) + 1
            if chunk and (len(chunk) >= max_docs or size + n > max_bytes):
                yield chunk
                chunk, size = [], 0
            chunk.append(row)
            size += n
    if chunk:
        yield chunk


def settle(chunk: list[dict], send: Transport, backoff: Backoff, sleep=time.sleep) -> Iterator[tuple]:
    """Send one chunk until all its documents are settled; yields a row of ``OUTCOME`` for each.

    Lost connections and lasting lack of capacity are waited for within the budget
    of ``backoff`` each, then the task fails.
    """
    rng, waited, attempt = random.Random(), 0.0, 0
    while chunk:
        attempt += 1
        body = "\n".join(row["payload"] for row in chunk) + "\n"
        reply, _ = send_with_retry(lambda text: send(text, chunk), body, backoff, sleep)
        busy = []
        for row, error in zip(chunk, item_errors(reply, len(chunk))):
            if error and error[0] == BUSY:
                busy.append(row)
            else:
                yield row["_index"], row["_id"], attempt, error is None, *(error or (None, None))
        if busy:
            pause = backoff.wait(attempt - 1, rng)
            waited += pause
            if waited > backoff.budget:
                raise TimeoutError(f"the endpoint refused {len(busy)} documents for lack of capacity to the end")
            sleep(pause)
        chunk = busy


def deliver_bulk(documents: DataFrame, make_transport: Callable[[], Transport], max_docs: int = CHUNK_SIZE,
                 max_bytes: int = 10 * 1024 * 1024, backoff: Backoff | None = None) -> DataFrame:
    """Send ``documents`` (``_index``, ``_id``, ``payload``) in bounded chunks; one ``OUTCOME`` row each.

    ``make_transport`` runs once per task.  Further columns reach the transport with
    the rows.  Every evaluation sends, so write the result before reading it twice.
    """
    backoff = backoff or Backoff()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = make_transport()
        for chunk in _chunks(frames, max_docs, max_bytes):
            out = pd.DataFrame(list(settle(chunk, send, backoff)),
                               columns=["_index", "_id", "attempts", "written", "status", "error_type"])
            yield out.astype({"status": "Int32"})

    return documents.mapInPandas(run, OUTCOME)


# --- rehearsing against recorded replies ------------------------------------------------

def recorded_answers(responses: DataFrame) -> DataFrame:
    """The answers that recorded bulk ``responses`` hold for each document, by ``(_index, _id)``.

    ``busy``: how often the document was refused for lack of capacity before its
    first other answer, whose error, if any, is in ``refused``, ``status`` and
    ``error_type``.  The answers are counted, not listed, however many there are.
    """
    order = F.struct("sent_at", "batch_id", "item_pos")
    items = staged(reply_items(responses).where("_index is not null and _id is not null").select(
        "_index", "_id", order.alias("place"), F.col("error").isNotNull().alias("refused"), "status", "error_type"),
        "answers")
    busy = F.col("refused") & F.coalesce(F.col("status") == BUSY, F.lit(False))
    final = items.where(~busy).groupBy("_index", "_id").agg(
        F.min_by(F.struct("refused", "status", "error_type"), "place").alias("answer"), F.min("place").alias("stop"))
    waits = (items.where(busy).select("_index", "_id", "place").join(final.drop("answer"), ["_index", "_id"], "left")
             .where("stop is null or place < stop").groupBy("_index", "_id").agg(F.count(F.lit(1)).alias("busy")))
    return staged(final.join(waits, ["_index", "_id"], "full_outer").select("_index", "_id", "busy", "answer.*"), "answers")


def with_answers(documents: DataFrame, answers: DataFrame, index: str) -> DataFrame:
    """``documents`` of collection ``index`` with their :func:`recorded_answers`, met by the packed id in ``_key``.

    Documents that already lie by this key stay there; only the answers move.
    """
    # Documents have canonical ids, and an answer counts only for exactly the id it names.
    known = (answers.where((F.col("_index") == index) & (F.col("_id") == uuid_key("_id")))
             .select(packed_key("_id").alias("_key"), "busy", "refused", "status", "error_type"))
    return documents.join(known, "_key", "left").select(
        *documents.columns, F.coalesce("busy", F.lit(0)).alias("busy"),
        F.coalesce("refused", F.lit(False)).alias("refused"), "status", "error_type")


class Rehearsal:
    """A transport that sends nothing and gives the answers of :func:`recorded_answers`."""

    def __init__(self):
        self.sendings: dict[tuple, int] = {}

    def __call__(self, body: str, rows: list[dict]) -> str:
        return json.dumps({"items": [{"index": self._answer(row)} for row in rows]})

    def _answer(self, row: dict) -> dict:
        key = row["_index"], row["_id"]
        n = self.sendings.pop(key, 0)
        if n < row["busy"]:
            self.sendings[key] = n + 1
            return {"status": BUSY, "error": {"type": "busy"}}
        if not row["refused"]:
            return {"status": 200}
        status = None if pd.isna(row["status"]) else int(row["status"])
        return {"status": status, "error": {"type": row["error_type"]}}
