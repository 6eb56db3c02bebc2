"""Command-line runner: ``python -m rivulet JOB DATA_DIR [--output DIR]``.

Runs one job over the tables in DATA_DIR. Batch jobs write their result to ``--output``
when given (else print a sample); stream jobs keep checkpoint and sink under it.
"""

from __future__ import annotations

import argparse
import sys

from rivulet.plans import (alerts, cdc, changelogs, generators, joins, messages, shaping, spend,
                           streams, text)
from rivulet.session import build_session, drop_staged

JOB_MODULES = [spend, text, changelogs, streams, cdc, shaping, joins, alerts, messages,
               generators]


def jobs() -> dict[str, object]:
    """Every public job of the plan modules, by name: ``fn(spark, data_dir, output, ...)``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:3] == ("spark", "data_dir", "output")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rivulet", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="result or stream folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error("need a known job and a data folder")
    spark = build_session(master=args.master, app_name=f"rivulet-{args.job}")
    result = registry[args.job](spark, args.data_dir, args.output)
    if args.output is None:
        result.show(20, truncate=False)
    drop_staged(spark)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
