"""Start a stream over a message log and keep it running.

    python -m tessera.streaming <job> <output_dir> [--format kafka|parquet|...] [--path <folder>]
                                [--option name=value ...] [--every "1 minute" | --once]

``<output_dir>`` holds the job's checkpoint and output; started again on the same folder, a job
goes on where it stopped.  Kafka needs the options ``kafka.bootstrap.servers`` and ``subscribe``;
any other format reads files with the same columns from ``--path``.
"""

from __future__ import annotations

import argparse
import sys

from tessera.__main__ import pair
from tessera.session import build_session
from tessera.sources.messages import read_messages
from tessera.streaming import jobs
from tessera.streaming.runner import run_to_end

STREAMS = {
    "decode_messages": jobs.start_decode_messages,
    "sentiment": jobs.start_sentiment_stream,
    "sentiment_totals": jobs.start_sentiment_totals,
    "hashtag_counts": jobs.start_hashtag_counts,
    "hashtag_moods": jobs.start_hashtag_moods,
    "news_sentences": jobs.start_news_sentences,
    "event_coding": jobs.start_event_coding,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera.streaming", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(STREAMS))
    parser.add_argument("output_dir")
    parser.add_argument("--format", default="kafka")
    parser.add_argument("--path", help="folder of message files, unless the format is kafka")
    parser.add_argument("--option", action="append", default=[], type=pair, metavar="NAME=VALUE",
                        help="an option of the source; may be repeated")
    pace = parser.add_mutually_exclusive_group()
    pace.add_argument("--every", default="1 minute", help="time between batches")
    pace.add_argument("--once", action="store_true", help="stop at the end of the current input")
    args = parser.parse_args(argv)
    if args.format != "kafka" and not args.path:
        parser.error("files need --path")
    spark = build_session(app_name=f"tessera-{args.job}")
    messages = read_messages(spark, args.format, dict(args.option), args.path)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    run_to_end(STREAMS[args.job](messages, args.output_dir.rstrip("/"), trigger=trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())
