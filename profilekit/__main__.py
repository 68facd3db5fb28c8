"""Run one named job from the command line and write its result as Parquet.

    python -m profilekit nationality_counts s3://lake/profiles/2026-03 s3://out/nat

Under spark-submit, ship the package with ``--py-files`` and call
``profilekit.__main__.main()`` from the submitted script.
``python -m profilekit --list`` prints the job names.

    python -m profilekit serve settings.json

runs the continuous job until it is stopped; see ``profilekit.streaming.service``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from profilekit.plans import messages, privacy, streams, tables
from profilekit.session import build_session
from profilekit.streaming.service import serve


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every named job: public functions of the plan modules taking (spark, folder)."""
    found = {}
    for module in (messages, tables, privacy, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="profilekit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("folder", nargs="?", help="folder holding the input tables as <name>.parquet; for serve, the settings file")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet); omit to print")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(available))
        return 0
    if args.job == "serve" and args.folder:
        with open(args.folder) as file:
            serve(spark or build_session(), json.load(file))
        return 0
    if args.job not in available or not args.folder:
        parser.error(f"give a job ({', '.join(available)}) and an input folder")
    session = spark or build_session()
    result = available[args.job](session, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
