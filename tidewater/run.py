"""Run one job from the command line and write its result as Parquet.

    python -m tidewater.run payments.weekly_card_spend /data/warehouse /data/out/weekly \
        --param lo=2022-01-03 --param hi=2022-12-26

The job is ``tidewater.plans.<module>.<function>``, called as ``fn(spark, source, **params)``
where ``source`` is the table folder (table jobs) or the landing root (file jobs).
"""

from __future__ import annotations

import argparse
import importlib

from tidewater.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("job", help="<module>.<function> below tidewater.plans")
    ap.add_argument("source", help="table folder or landing root")
    ap.add_argument("output", help="where to write the result as Parquet")
    ap.add_argument("--param", action="append", default=[], help="name=value keyword argument")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    module, func = args.job.rsplit(".", 1)
    fn = getattr(importlib.import_module(f"tidewater.plans.{module}"), func)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    fn(spark, args.source, **params).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
