"""Command-line entry for scheduled runs (``python -m sokoni`` or spark-submit)::

    spark-submit sokoni/__main__.py daily_build  /data/exports /warehouse
    spark-submit sokoni/__main__.py raw_quality_scan /data/exports
    spark-submit sokoni/__main__.py source_contract_check /data/exports --max-age-hours 30

The exit status is 1 when a check fails (a release check, a source
contract or a model test), so the scheduler stops the downstream work.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sokoni.operators.quality import ChecksFailed, raise_on_failure
from sokoni.plans import jobs
from sokoni.plans.models import Models
from sokoni.session import configure, new_run_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sokoni")
    parser.add_argument("job", choices=["daily_build", "raw_quality_scan", "source_contract_check",
                                        "publish_metrics_if_valid"])
    parser.add_argument("raw_root")
    parser.add_argument("warehouse", nargs="?")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--max-age-hours", type=float, help="one age limit for all sources instead of their own")
    args = parser.parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"sokoni-{args.job}").getOrCreate())
    m = Models(spark, args.raw_root)
    try:
        if args.job == "daily_build":
            warehouse = args.warehouse or new_run_dir(spark, "daily_build")
            jobs.daily_build(spark, args.raw_root, warehouse, args.as_of)
            raise_on_failure(jobs.read_table(spark, f"{warehouse}/model_test_results"), "model tests")
        elif args.job == "raw_quality_scan":
            raise_on_failure(m.raw_quality_scan(), "raw checks")
        elif args.job == "source_contract_check":
            raise_on_failure(m.source_contract_check(args.as_of, max_age_hours=args.max_age_hours), "source contracts")
        else:
            table = f"{args.warehouse}/metrics_daily" if args.warehouse else None
            raise_on_failure(jobs.publish_metrics_if_valid(spark, args.raw_root, table), "metric release checks")
    except ChecksFailed as err:
        print(err, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
