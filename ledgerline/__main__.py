"""Run one named report over a data folder: ``python -m ledgerline REPORT FOLDER``.

The report's rows are shown, or written as Parquet with ``--output``.  The
session gets the large-input settings of :mod:`ledgerline.settings`;
``--checkpoint-dir`` names the shared folder for intermediates and stream
checkpoints.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerline import settings
from ledgerline.plans import reports
from ledgerline.streaming import reports as live_reports


def named_reports() -> dict:
    """Every report taking ``(spark, folder)``, by name."""
    found = {}
    for module in (reports, live_reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "folder"]:
                if all(p.default is not p.empty for p in list(inspect.signature(fn).parameters.values())[2:]):
                    found[name] = fn
    return found


def main() -> None:
    available = named_reports()
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=sorted(available))
    parser.add_argument("folder", help="data folder holding the input tables")
    parser.add_argument("--checkpoint-dir", required=True, help="folder shared by all executors")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args()
    builder = settings.configure(SparkSession.builder.appName(f"ledgerline-{args.report}"), args.checkpoint_dir)
    spark = builder.getOrCreate()
    try:
        result = available[args.report](spark, args.folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
