"""Run one named job over a folder of tables and write its result as Parquet.

    python -m reviewpulse list
    python -m reviewpulse <job> <tables_dir> <out_dir> [--master local[8]]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reviewpulse.plans import alerts, messages, panels, readings, reviews, series, service, statistics
from reviewpulse.session import build_session
from reviewpulse.streaming import alerts as stream_alerts
from reviewpulse.streaming import jobs as stream_jobs
from reviewpulse.streaming import monitoring

MODULES = (messages, reviews, statistics, series, panels, alerts, readings, service,
           stream_jobs, stream_alerts, monitoring)


def jobs() -> dict:
    """Every public function taking ``(spark, tables_dir)`` with defaults for the rest."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            if [p.name for p in params[:2]] != ["spark", "tables_dir"]:
                continue
            if sig.return_annotation not in ("DataFrame", "DataFrame | None"):
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="reviewpulse")
    ap.add_argument("job")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    table = jobs()
    if args.job == "list":
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.tables_dir or not args.out_dir:
        ap.error("give a job from 'list', a tables folder and an output folder")
    spark = build_session(f"reviewpulse-{args.job}", args.master)
    table[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
