"""Run one job from the command line.

    python -m stationflow <job> <tables_dir> [--master local[8]] [--show 20]

Prints the job's result. Jobs are the functions of ``stationflow.plans``
modules that take a session and a tables folder; ``--list`` names them.
"""

from __future__ import annotations

import argparse
import inspect

from stationflow.plans import landings, observations, report, stations, training
from stationflow.session import build_session

MODULES = [stations, landings, observations, training, report]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m stationflow")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args()
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(args.master)
    table[args.job](spark, args.tables_dir).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
