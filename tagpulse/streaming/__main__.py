"""Command line for the streaming trend jobs.

    python -m tagpulse.streaming statuses --input /landing/statuses \\
        --checkpoint /shared/ck/statuses --out /shared/trends/statuses --delay "30 seconds"
    python -m tagpulse.streaming messages --kafka broker:9092 --topics posts.tracked,posts.tracked.eu \\
        --checkpoint /shared/ck/kafka --out /shared/trends/kafka --slide 2 --once-per-position

The job runs until stopped (``--available-now`` processes what is there and
ends).  Restarting with the same checkpoint resumes where it stopped.  Every
closed window's report is printed; its top rows and each tick's volume are
stored under ``--out``.
"""

from __future__ import annotations

import argparse

from tagpulse.streaming import jobs, markers

TIME_COLUMN = {"statuses": "ingested_at", "feed": "received_at", "envelopes": "ts", "messages": "timestamp"}


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="tagpulse.streaming", description="Run a streaming trend job.")
    p.add_argument("source", choices=sorted(TIME_COLUMN))
    p.add_argument("--input", help="landing folder of the source")
    p.add_argument("--kafka", help="bootstrap servers; read broker records from Kafka instead of --input")
    p.add_argument("--topics", default="posts.tracked,posts.tracked.eu")
    p.add_argument("--starting-offsets", default="latest")
    p.add_argument("--keywords", help="folder of the keywords table (feed source)")
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--slide", type=int, default=5)
    p.add_argument("--horizons", default="60,10")
    p.add_argument("--delay", help="watermark delay on the event time; by default none, but for broker records "
                                   f"{jobs.BROKER_DELAY}, as their clocks differ")
    p.add_argument("--once-per-position", action="store_true", help="count each broker record once")
    p.add_argument("--heartbeat", action="store_true",
                   help="add clock heartbeats so idle ticks still report (statuses and envelopes, whose "
                        "time is arrival time)")
    p.add_argument("--available-now", action="store_true")
    p.add_argument("--quiet", action="store_true", help="store the report without printing it")
    args = p.parse_args(argv)

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.getOrCreate()
    horizons = [int(h) for h in args.horizons.split(",")]
    topics = args.topics.split(",")
    time_col = TIME_COLUMN[args.source]
    args.delay = args.delay or (jobs.BROKER_DELAY if args.source == "messages" else "0 seconds")
    delay = args.delay
    if args.source == "statuses":
        stream = jobs.status_stream(spark, args.input)
    elif args.source == "envelopes":
        stream = jobs.envelope_stream(spark, args.input)
    elif args.source == "feed":
        from tagpulse.sources.tables import read_table
        keywords = read_table(spark, args.keywords, "keywords")
        stream = jobs.tracked_feed_stream(spark, args.input, keywords, args.delay)
        delay = None
    else:
        if args.kafka:
            from tagpulse.sources import kafka
            records = kafka.read_stream(spark, args.kafka, topics, args.starting_offsets)
        else:
            from tagpulse.sources.tables import MESSAGE_SCHEMA
            records = jobs.read_landed(spark, args.input, MESSAGE_SCHEMA)
        stream = jobs.message_texts(records, topics)
        if args.once_per_position:
            stream = jobs.once_per_position(stream, args.delay)
            delay = None
    if args.heartbeat:
        if args.source not in ("statuses", "envelopes"):
            p.error("--heartbeat is for statuses and envelopes")
        stream = stream.unionByName(markers.clock_heartbeats(stream, time_col, args.slide))
    query = jobs.start_trends(stream, time_col, args.out, args.checkpoint, horizons, args.slide, delay,
                              available_now=args.available_now,
                              processing_time=None if args.available_now else f"{args.slide} seconds",
                              console=not args.quiet, volume=True)
    query.awaitTermination()


if __name__ == "__main__":
    main()
