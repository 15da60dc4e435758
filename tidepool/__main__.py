"""Run one job from the command line and write its result as Parquet.

    python -m tidepool JOB TABLES OUT [--work FOLDER] [--until-stopped]

JOB is a job name (``python -m tidepool --list`` prints them), TABLES the landing folder of
tables and OUT a new folder for the result.  The session comes from the usual Spark settings
(``spark-submit`` options or ``spark-defaults.conf``); ``spark.checkpoint.dir`` must name a
folder every executor can reach.

A streaming job ends when it has read the data present.  With ``--until-stopped`` it goes on with new data
until the process gets SIGTERM or SIGINT, stops between two micro-batches and then writes its result.
``--work`` names the job's folder for progress and output; a job that is given the same one resumes.
"""

from __future__ import annotations

import argparse
import inspect
import signal
import sys
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidepool.plans import devices, event_feeds, events, files, lines, live_words, topics, word_counts
from tidepool.streaming.runner import until_stopped

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that takes ``(spark, tables)``, by name."""
    found: dict[str, Job] = {}
    for module in (word_counts, files, lines, live_words, topics, devices, events, event_feeds):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                if _required(fn) == ["spark", "tables"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def _required(fn) -> list[str]:
    """Names of the parameters of ``fn`` that have no default."""
    params = inspect.signature(fn).parameters.values()
    return [p.name for p in params if p.default is inspect.Parameter.empty]


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--work", help="folder for a streaming job's progress and output")
    parser.add_argument("--until-stopped", action="store_true", help="keep a streaming job running until SIGTERM or SIGINT")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if not (args.job and args.tables and args.out) or args.job not in available:
        parser.print_usage(sys.stderr)
        return 2
    job = available[args.job]
    if (args.work or args.until_stopped) and "work" not in inspect.signature(job).parameters:
        print(f"{args.job} is no streaming job", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"tidepool {args.job}").getOrCreate()
    settings = {"work": args.work} if args.work else {}
    if args.until_stopped:
        stop = threading.Event()
        before = {number: signal.signal(number, lambda *_: stop.set()) for number in (signal.SIGTERM, signal.SIGINT)}
        with until_stopped(stop):
            result = job(spark, args.tables, **settings)
        for number, handler in before.items():
            signal.signal(number, handler)
    else:
        result = job(spark, args.tables, **settings)
    result.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
