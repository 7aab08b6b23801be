"""Run one job over a data folder and store its result.

    python -m wardflow JOB DATA_DIR [--as-of "YYYY-MM-DD HH:MM:SS"] [--out PATH] [--format parquet|csv|show]

``JOB`` is ``module.function`` below ``wardflow.plans``, for example
``clinical.readmissions`` or ``pipeline.cdc_to_fact_tables``; ``--list``
prints them.  The session comes from ``spark-submit`` or is created locally.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from wardflow import plans
from wardflow.session import build_session
from wardflow.sources.sinks import CSV_OPTIONS


def available_jobs() -> dict[str, object]:
    jobs = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        if mod.name.endswith("_sql"):
            continue
        module = importlib.import_module(f"wardflow.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                jobs[f"{mod.name}.{name}"] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m wardflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--out")
    parser.add_argument("--format", default="show", choices=("parquet", "csv", "show"))
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    spark = build_session()
    if args.as_of:
        spark.conf.set("wardflow.asOf", args.as_of)
    df = jobs[args.job](spark, args.data_dir)
    if args.format == "show" or not args.out:
        df.show(50, truncate=False)
    elif args.format == "csv":
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(args.out)
    else:
        df.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
