"""Command line: publish events, consume a topic, or run a report.

    python -m tidemark produce --count 50 --topic member-actions --folder OUT
    python -m tidemark produce --count 50 --topic member-actions --servers HOST:9092
    python -m tidemark consume --users PATH --checkpoint DIR --target DIR \\
        (--servers HOST:9092 | --folder DIR) [--topic member-actions] [--run-seconds 10]
    python -m tidemark report NAME --tables DIR --out DIR

``consume`` keeps running counts per user id, joined to the user lookup,
and writes the whole result after every micro-batch (and to the console
with ``--console``); a later run with the same checkpoint continues where
the last one stopped. ``report`` runs any job of ``tidemark.jobs`` over a
folder of tables and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import time

from tidemark import jobs
from tidemark.operators.events import encode_json, enrich_counts, running_count
from tidemark.session import build_session
from tidemark.sources.generate import generate_action_events
from tidemark.sources.tables import load_user_dimension
from tidemark.sources.topics import (
    publish_to_folder, publish_to_kafka, stream_kafka_topic, stream_topic_folder,
)
from tidemark.streaming.actions import action_stream, run_user_action_counts
from tidemark.streaming.run import console_writer, run


def _produce(args) -> None:
    spark = build_session("tidemark-produce")
    events = generate_action_events(spark, args.count, ids=args.ids, seed=args.seed)
    messages = encode_json(events)
    if args.servers:
        publish_to_kafka(messages, args.servers, args.topic, retries=args.retries)
    else:
        publish_to_folder(messages, args.folder, args.topic, publish_id=args.publish_id)


def _consume(args) -> None:
    spark = build_session("tidemark-consume")
    if args.servers:
        envelope = stream_kafka_topic(spark, args.servers, args.topic,
                                      fail_on_data_loss=args.fail_on_data_loss,
                                      extra={"maxOffsetsPerTrigger": str(args.batch_limit)} if args.batch_limit else None)
    else:
        envelope = stream_topic_folder(spark, args.folder, topic=args.topic, max_files_per_trigger=args.batch_limit)
    users = load_user_dimension(spark, args.users)
    # Kafka delivers each offset once under a checkpoint; a folder may hold copies.
    dedupe = not args.servers
    if args.console:
        stream = action_stream(envelope, "id", dedupe=dedupe).select("id")
        counts = enrich_counts(running_count(stream), users)
        run(console_writer(counts, "complete", checkpoint=args.checkpoint), args.run_seconds)
        return
    result = run_user_action_counts(envelope, users, args.target, args.checkpoint,
                                    run_seconds=args.run_seconds, dedupe=dedupe)
    result.show(args.show, truncate=False)


def _report(args) -> None:
    spark = build_session("tidemark-report")
    started = time.perf_counter()
    getattr(jobs, args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    print(f"{args.name}: written to {args.out} in {time.perf_counter() - started:.1f}s")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    produce = sub.add_parser("produce", help="publish seeded synthetic action events")
    produce.add_argument("--count", type=int, default=50)
    produce.add_argument("--ids", type=int, default=5)
    produce.add_argument("--seed", type=int, default=42)
    produce.add_argument("--topic", default="member-actions")
    produce.add_argument("--retries", type=int, default=5)
    produce.add_argument("--publish-id", type=int, default=0)
    target = produce.add_mutually_exclusive_group(required=True)
    target.add_argument("--servers")
    target.add_argument("--folder")
    produce.set_defaults(handler=_produce)

    consume = sub.add_parser("consume", help="running counts per user, resumable")
    source = consume.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers")
    source.add_argument("--folder")
    consume.add_argument("--topic", default="member-actions")
    consume.add_argument("--users", required=True, help="Parquet user lookup")
    consume.add_argument("--checkpoint", required=True)
    consume.add_argument("--target", help="folder for result snapshots")
    consume.add_argument("--run-seconds", type=float, default=None,
                         help="stop after this long; default: drain available input")
    consume.add_argument("--batch-limit", type=int, default=None,
                         help="most records (of a folder: files) taken in one micro-batch")
    consume.add_argument("--fail-on-data-loss", action="store_true")
    consume.add_argument("--console", action="store_true")
    consume.add_argument("--show", type=int, default=20)
    consume.set_defaults(handler=_consume)

    report = sub.add_parser("report", help="run a named job over a folder of tables")
    report.add_argument("name")
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True)
    report.set_defaults(handler=_report)

    args = parser.parse_args(argv)
    if args.command == "consume" and not args.console and not args.target:
        parser.error("consume needs --target unless --console is given")
    args.handler(args)


if __name__ == "__main__":
    main()
