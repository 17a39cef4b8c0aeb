"""Run a job from the shell: ``python -m ledgerlens JOB DATA_DIR OUTPUT``.

The result is written as Parquet to OUTPUT. ``--list`` prints the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlens import config, jobs


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            lines = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:34s} {lines[0] if lines else ''}")
        return
    if args.job not in found or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output path")
    spark = config.build_session(f"ledgerlens-{args.job}", master=args.master)
    found[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
