"""Command line: run a batch publishing job or start a streaming job.

Examples::

    python -m logfold publish-word-counts --input logs/line_log --output out/words
    python -m logfold word-count-stream --input logs/lines/ --output out/words --checkpoint ckpt/words
    python -m logfold enrichment-stream --input logs/ --output out/enriched \\
        --checkpoint ckpt/enriched --continuous

    python -m logfold ingest-topics --servers broker:9092 --topics purchase_log,profile_log \\
        --output logs/ --checkpoint ckpt/topics

Streaming jobs read every Parquet file that appears in ``--input`` (one log per
folder); the enrichment job reads ``purchase_log*.parquet`` and
``profile_log*.parquet`` from one folder, or purchases from ``--input`` and
profiles from ``--profiles``. By default they process what is there and stop (``availableNow``);
with ``--continuous`` they keep running. Restarting with the same
``--checkpoint`` resumes where the job stopped. ``ingest-topics`` keeps Kafka topics as logs
in ``--output``, which any other job can take as ``--input``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logfold.plans import balances, colors, enrichment, profiles, words
from logfold.session import configure
from logfold.sources.kafka import kafka_records
from logfold.streaming import jobs
from logfold.streaming.ingest import run_topic_ingest

STREAMS = {
    "word-count-stream": jobs.run_word_count_stream,
    "word-update-stream": jobs.run_word_update_stream,
    "color-count-stream": jobs.run_color_count_stream,
    "color-update-stream": jobs.run_color_update_stream,
    "account-balance-stream": jobs.run_account_balance_stream,
    "balance-update-stream": jobs.run_balance_update_stream,
    "hourly-volume-stream": jobs.run_hourly_volume_stream,
}

PUBLISHERS = {
    "publish-word-counts": words.publish_word_counts,
    "publish-color-counts": colors.publish_color_counts,
    "publish-balances": balances.publish_balances,
    "publish-word-count-updates": words.publish_word_count_updates,
    "publish-color-count-updates": colors.publish_color_count_updates,
    "publish-balance-updates": balances.publish_balance_updates,
    "publish-profiles": profiles.publish_profiles,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*STREAMS, *PUBLISHERS, "enrichment-stream", "publish-enrichment", "ingest-topics"]))
    parser.add_argument("--input", help="log file or folder (purchases for enrichment)")
    parser.add_argument("--servers", help="Kafka servers (ingest-topics)")
    parser.add_argument("--topics", help="names of topics, separated by commas (ingest-topics)")
    parser.add_argument("--profiles", help="profile changelog (enrichment jobs)")
    parser.add_argument("--output", required=True)
    parser.add_argument("--checkpoint", help="checkpoint folder (streaming jobs)")
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--continuous", action="store_true", help="keep a streaming job running")
    args = parser.parse_args(argv)
    if args.job == "ingest-topics" and not (args.servers and args.topics):
        parser.error("ingest-topics needs --servers and --topics")
    if args.job != "ingest-topics" and not args.input:
        parser.error(f"{args.job} needs --input")

    spark = configure(SparkSession.builder.appName(f"logfold {args.job}").getOrCreate())
    if args.job in PUBLISHERS:
        PUBLISHERS[args.job](spark, args.input, args.output)
        return
    if args.job == "publish-enrichment":
        enrichment.publish_enrichment(spark, args.input, args.profiles, args.output)
        return
    if not args.checkpoint:
        parser.error("streaming jobs need --checkpoint")
    once = not args.continuous
    if args.job == "ingest-topics":
        topics = args.topics.split(",")
        records = kafka_records(spark, args.servers, topics)
        queries = [run_topic_ingest(spark, records, args.output, args.checkpoint, topics, once)]
    elif args.job == "enrichment-stream" and args.profiles is None:
        # Both logs in one folder, as purchase_log*.parquet and profile_log*.parquet.
        queries = jobs.run_enrichment_stream(
            spark, args.input, args.output, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger, once=once,
        )
    elif args.job == "enrichment-stream":
        queries = jobs.run_enrichment_stream(
            spark, args.input, args.output, args.checkpoint,
            purchase_name=None, profile_name=None, profile_source=args.profiles,
            max_files_per_trigger=args.max_files_per_trigger, once=once,
        )
    else:
        queries = STREAMS[args.job](
            spark, args.input, args.output, args.checkpoint, name=None,
            max_files_per_trigger=args.max_files_per_trigger, once=once,
        )
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
