"""Run a job from the command line: ``python -m tablewarden <job> <data_dir> [--show N] [--out DIR]``.

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from tablewarden import jobs
from tablewarden.session import build_session
from tablewarden.streaming import jobs as stream_jobs


def available() -> dict:
    out = {}
    for module in (jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main() -> None:
    known = available()
    parser = argparse.ArgumentParser(prog="tablewarden")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(master=args.master)
    df = known[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
