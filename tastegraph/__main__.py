"""Run one job and store its result as Parquet.

    python -m tastegraph JOB DATA_DIR OUT_DIR [--users ID ...] [--n N] [--files DIR]
                         [--conf key=value ...]
    python -m tastegraph --list

JOB is the name of a job in ``tastegraph.plans`` (for example
``cooccurrence`` or ``recommend_per_user``); DATA_DIR holds the Parquet
tables; OUT_DIR receives the result. ``--users`` names the listeners to
recommend for, ``--n`` the length of a list, and ``--files`` the folder for side
outputs (quarantines, text layouts), for the jobs that take them.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from tastegraph.plans import evaluation, factors, files, ids, rating_log, recommend, similarity
from tastegraph.session import build_session

_MODULES = (rating_log, similarity, recommend, evaluation, factors, files, ids)


def jobs() -> dict[str, Callable]:
    """Every public job function ``job(spark, data_dir)`` of the plans."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "load_")):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tastegraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE",
                        help="a Spark setting for the session")
    parser.add_argument("--users", type=int, nargs="+", metavar="ID", help="listeners to recommend for")
    parser.add_argument("--n", type=int, help="entries of a top list")
    parser.add_argument("--files", metavar="DIR", help="folder for the job's side outputs")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list:
        for name, fn in known.items():
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name}: {summary}")
        return 0
    if not (args.job and args.data_dir and args.out_dir) or args.job not in known:
        parser.print_usage(sys.stderr)
        return 2
    given = {"user_ids": args.users, "n": args.n, "output": args.files}
    given = {k: v for k, v in given.items() if v is not None}
    if unknown := given.keys() - inspect.signature(known[args.job]).parameters:
        print(f"{args.job} doesn't take {', '.join(sorted(unknown))}", file=sys.stderr)
        return 2
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(app_name=f"tastegraph-{args.job}", conf=conf)
    known[args.job](spark, args.data_dir, **given).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
