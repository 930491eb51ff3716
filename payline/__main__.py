"""Command line: run one pipeline job against a table store.

    python -m payline refresh --store hdfs:///warehouse/dividends --raw hdfs:///landing/raw_dividends
    python -m payline refresh --full-refresh --as-of 2026-01-05 ...
    python -m payline ingest --store ... --log hdfs:///landing/dividend_messages

``refresh`` lands new batches, checks bronze, loads silver and rebuilds gold,
then prints the row count of each table.  ``ingest`` runs the broker-log
capture stream over what the log holds now and then the streaming upserts.
"""

from __future__ import annotations

import argparse
from datetime import date

from payline.plans import jobs
from payline.session import build_session
from payline.sources.feed import read_raw, stream_messages
from payline.sources.tables import TableStore
from payline.streaming import capture, upserts


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="payline")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="one whole pipeline run")
    run.add_argument("--store", required=True, help="folder holding the pipeline's tables")
    run.add_argument("--raw", required=True, help="Parquet landing table of raw dividend rows")
    run.add_argument("--as-of", type=date.fromisoformat, default=None, help="calendar date (default: today, UTC)")
    run.add_argument("--full-refresh", action="store_true", help="rebuild silver and gold from all of bronze")
    run.add_argument("--rebuild-bronze", action="store_true", help="rebuild every table from the landing table alone")
    run.add_argument("--strict", action="store_true", help="fail on unparseable values instead of NULLing them")
    ingest = sub.add_parser("ingest", help="capture the broker log and update the streaming tables")
    ingest.add_argument("--store", required=True)
    ingest.add_argument("--log", required=True, help="folder or file of broker-log Parquet exports")
    for p in (run, ingest):
        p.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session("payline-" + args.command, shuffle_partitions=args.shuffle_partitions)
    store = TableStore(spark, args.store)
    if args.command == "refresh":
        counts = jobs.refresh(store, read_raw(spark, args.raw), as_of=args.as_of,
                              full_refresh=args.full_refresh, strict=args.strict, rebuild_bronze=args.rebuild_bronze)
        counts.show(truncate=False)
    else:
        stream = stream_messages(spark, args.log)
        capture.start_capture(spark, stream, store, store.path("_checkpoints/capture")).awaitTermination()
        upserts.start_stream_silver(spark, store, store.path("_checkpoints/stream_silver")).awaitTermination()
        upserts.start_latest_event(spark, store, store.path("_checkpoints/latest_event")).awaitTermination()


if __name__ == "__main__":
    main()
