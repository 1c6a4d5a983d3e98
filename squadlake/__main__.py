"""Command line: run one job over a folder of landed tables.

    python -m squadlake list
    python -m squadlake run foreigner_ratio /data/landed --show 20
    python -m squadlake run fact_load /data/landed --out /data/exports/fact

``--master`` and ``--checkpoint-dir`` are passed to the session; on a cluster
leave ``--master`` to spark-submit and point ``--checkpoint-dir`` at shared
storage.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from squadlake.plans import jobs


def available_jobs() -> dict:
    """Public ``plans.jobs`` functions of ``(spark, data_dir)`` (other parameters defaulted) returning a DataFrame."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        params = list(sig.parameters.values())
        takes_dir = [p.name for p in params[:2]] == ["spark", "data_dir"]
        rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if takes_dir and rest_defaulted and sig.return_annotation in ("DataFrame", "DataFrame | None"):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="squadlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed <table>.parquet files")
    run.add_argument("--master", default=None)
    run.add_argument("--checkpoint-dir", default=None, help="shared folder for checkpoints and stored tables")
    run.add_argument("--warehouse", default=None, help="folder of a lasting warehouse, for jobs that store tables")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 prints none)")
    run.add_argument("--out", default=None, help="write the result as Parquet here instead of printing")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m squadlake list'")

    options = {"warehouse": args.warehouse} if args.warehouse else {}
    if options and "warehouse" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} stores no tables, so it takes no --warehouse")

    from squadlake.session import build_session

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    result = registry[args.job](spark, args.data_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
