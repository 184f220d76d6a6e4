"""Command line: run a report over a folder of landed tables, a batch job, or the live job.

    python -m windlytics list
    python -m windlytics report archive_daily_summary /data/landed /data/out/daily --format parquet
    python -m windlytics job build_station_catalog /data/landed /data/out/catalog
    python -m windlytics live /data/live --option kafka.bootstrap.servers=broker:9092 --option subscribe=wind_obs
    python -m windlytics live /data/live --folder /data/topic --once

The live job goes on until it is stopped, and resumes from its folder when started again.
"""

from __future__ import annotations

import argparse
import json

from windlytics.plans import archive, catalog, insights, jobs, live, messages, observations, responses, stations
from windlytics.session import build_session
from windlytics.streaming.restart import run_live_pipeline

MODULES = [archive, catalog, insights, live, messages, observations, responses, stations]
JOBS = {f.__name__: f for f in [jobs.build_station_catalog, jobs.roll_up_archive, jobs.roll_up_archive_by_catalog_file,
                               jobs.compact_observations, jobs.publish_api_winds]}
# Jobs over text objects take other arguments; they are run from Python.


def reports() -> dict:
    """Every public ``(spark, tables_dir)`` function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="windlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("tables_dir")
    rep.add_argument("out")
    rep.add_argument("--format", default="parquet")
    job = sub.add_parser("job")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("tables_dir")
    job.add_argument("out_dir")
    stream = sub.add_parser("live")
    stream.add_argument("work_dir")
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="the topic as a folder of Parquet files")
    source.add_argument("--option", action="append", metavar="KEY=VALUE", help="an option of the Kafka source")
    stream.add_argument("--once", action="store_true", help="stop after the messages there are now")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(reports())))
        print("\n".join(f"job {n}" for n in sorted(JOBS)))
        return
    spark = build_session()
    if args.command == "report":
        reports()[args.name](spark, args.tables_dir).write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "live":
        kafka = dict(o.split("=", 1) for o in args.option) if args.option else None
        print(json.dumps(run_live_pipeline(spark, args.folder, args.work_dir, {"availableNow": True} if args.once else None, kafka)))
    else:
        print(json.dumps(JOBS[args.name](spark, args.tables_dir, args.out_dir), default=str))


if __name__ == "__main__":
    main()
