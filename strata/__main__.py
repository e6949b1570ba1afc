"""Run one warehouse job from the command line.

    python -m strata <job> <bronze folder> [--out PATH] [--show N] [--master URL]

Lists the jobs with ``python -m strata --list``.  The result is written as
Parquet to ``--out`` (a new folder) or shown.  Jobs that store tables need
``spark.checkpoint.dir`` to name shared storage (``--checkpoint-dir`` sets it
when the session has none).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import jobs, steps


def available_jobs() -> dict:
    found = {}
    for module in (jobs, steps):
        for name, fn in inspect.getmembers(module, callable):
            if name.startswith("_") or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--checkpoint-dir")
    parser.add_argument("--warehouse", help="lasting folder of the stored tables, for jobs that load them")
    parser.add_argument("--files", help="folder of delivered CSV files, for load_bronze and delivery_to_gold")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error("give a job from --list and the bronze folder")

    from strata.session import build_session, ensure_checkpoint_dir

    spark = build_session(args.master)
    if args.checkpoint_dir:
        ensure_checkpoint_dir(spark, args.checkpoint_dir)
    job = registry[args.job]
    options = {k: v for k, v in (("warehouse", args.warehouse), ("files", args.files)) if v}
    if unknown := set(options) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} takes no --{sorted(unknown)[0]}")
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
