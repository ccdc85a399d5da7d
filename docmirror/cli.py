"""Command line for the sync jobs.

    python -m docmirror.cli full-sync --source DIR --sink DIR --state DIR
    python -m docmirror.cli incremental-sync --source DIR --sink DIR --state DIR
    python -m docmirror.cli stream-sync --source DIR --feed PATH --sink DIR --checkpoint DIR

``--master`` defaults to the cluster's own setting (spark-submit) and
``--on-invalid fail`` stops a pass at the first invalid document.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from docmirror.session import DEFAULT_CONF


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("docmirror")
    if master:
        builder = builder.master(master)
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="docmirror")
    ap.add_argument("command", choices=["full-sync", "incremental-sync", "stream-sync"])
    ap.add_argument("--source", required=True, help="folder of the catalogue's Parquet tables")
    ap.add_argument("--sink", required=True, help="folder of the document collections")
    ap.add_argument("--state", help="folder of the cursor log")
    ap.add_argument("--feed", help="change feed (Parquet file or folder) for stream-sync")
    ap.add_argument("--checkpoint", help="checkpoint folder for stream-sync")
    ap.add_argument("--interval", default="5 minutes", help="stream-sync trigger interval")
    ap.add_argument("--once", action="store_true", help="stream-sync: process what is there, stop")
    ap.add_argument("--on-invalid", choices=["reject", "fail"], default="reject")
    ap.add_argument("--master")
    args = ap.parse_args(argv)
    spark = _session(args.master)
    from docmirror.plans import sync
    if args.command == "full-sync":
        r = sync.run_full_sync(spark, args.source, args.sink, args.state, args.on_invalid)
        print(json.dumps({"cursors": {k: str(v) for k, v in r.cursors.items()}}))
    elif args.command == "incremental-sync":
        r = sync.run_incremental_sync(spark, args.source, args.sink, args.state,
                                      on_invalid=args.on_invalid)
        print(json.dumps({"cursors": {k: str(v) for k, v in r.cursors.items()}}))
    else:
        from docmirror.streaming.feed import start_sync
        q = start_sync(spark, args.feed, args.source, args.sink, args.checkpoint,
                       available_now=args.once, interval=args.interval)
        q.awaitTermination()


if __name__ == "__main__":
    main()
