"""Command entry point.

Modes:

* ``landing``     generate one run of the eleven linked landing datasets and
                  write them as JSON under ``<prefix>/<system>/<entity>/<run>``
* ``relational``  recreate the relational drivers and restaurants tables and
                  load the rows bound for them (first row per id, quarantine,
                  insert if absent), after a connectivity check
* ``documents``   append a run of generated users and payments to the
                  document collections

Usage::

    python -m larder.cli relational --root /data/raw [--jdbc-url URL]
    python -m larder.cli landing --root /data/raw --prefix /lake/landing --rows 10000 --seed 7
    python -m larder.cli documents --root /data/raw --target /lake/docs --rows 500
"""

from __future__ import annotations

import argparse
import json
import logging
import sys
from datetime import datetime

from pyspark.sql import SparkSession

MODES = ("landing", "relational", "documents")

log = logging.getLogger("larder")


def run(spark: SparkSession, mode: str, root: str, **options):
    """Run one mode; an unknown mode is refused."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {', '.join(MODES)}")
    if mode == "relational":
        from larder.plans import relational as rel
        from larder.sources.relational import JdbcStore
        from larder.tables import read_table
        store = None
        if options.get("jdbc_url"):
            store = JdbcStore(spark, options["jdbc_url"], options.get("jdbc_properties"),
                              ping_sql=options.get("ping_sql", "SELECT 1 AS ok"))
        results = {}
        for table in options.get("tables") or ["drivers", "restaurants"]:
            source = read_table(spark, root, table)
            load = rel.seed_drivers_load if table == "drivers" else rel.seed_restaurants_load
            results[table] = load(spark, source, store)
            log.info("%s: inserted %d rows", table, results[table].inserted)
        return results
    if mode == "landing":
        from larder.plans import generation
        return generation.build_landing_zone_run(
            spark, root, prefix=options.get("prefix"), n=options.get("rows"),
            seed=options.get("seed", 7), run_time=options.get("run_time"))
    from larder.plans import generation
    return generation.seed_documents_run(spark, root, target=options.get("target"),
                                         n=options.get("rows", 500), seed=options.get("seed", 7),
                                         run_time=options.get("run_time"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("mode", choices=MODES)
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--prefix", help="landing zone folder (landing mode)")
    parser.add_argument("--target", help="document collections folder (documents mode)")
    parser.add_argument("--rows", type=int, help="rows per dataset")
    parser.add_argument("--seed", type=int, default=7)
    parser.add_argument("--run-time", help="run time, ISO text; default now")
    parser.add_argument("--jdbc-url", help="relational store; default catalog tables")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                        help="connection option such as user or driver; may be repeated")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    from larder.session import build_session
    spark = build_session("larder-" + args.mode, args.master)
    run_time = datetime.fromisoformat(args.run_time) if args.run_time else None
    result = run(spark, args.mode, args.root, prefix=args.prefix, target=args.target,
                 rows=args.rows, seed=args.seed, run_time=run_time, jdbc_url=args.jdbc_url,
                 jdbc_properties=dict(option.split("=", 1) for option in args.jdbc_option))
    if args.mode == "relational":
        print(json.dumps({t: r.inserted for t, r in result.items()}))
    else:
        result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
