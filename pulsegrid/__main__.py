"""Run one job from the command line.

    python -m pulsegrid alerting.vitals_alert_job /data/tables --out /data/alerts

The job is ``<module>.<function>`` under ``pulsegrid.plans``; it receives the
session and the tables folder. Its result is written as Parquet to ``--out``
(or its row count printed when no output folder is given).
"""

from __future__ import annotations

import argparse
import importlib

from pulsegrid.session import build_session


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or count its result."""
    parser = argparse.ArgumentParser(prog="python -m pulsegrid", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under pulsegrid.plans, e.g. readings.patient_latest_status")
    parser.add_argument("tables", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from the environment")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"pulsegrid.plans.{module_name}"), function_name)
    spark = build_session(f"pulsegrid-{function_name}", master=args.master)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
