"""Run a named report over a data root.

``python -m wxverify <report> <root> [--param name=value ...] [--out PATH] [--show N]``

``--param`` sets a keyword parameter of the report (for example
``--param day=2026-03-09`` for ``daily_score``; whole numbers are passed as
integers).  With ``--out`` the report is written as Parquet; otherwise its
first rows are printed.  ``python -m wxverify --list`` lists the report names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from wxverify.plans.catalog import REPORTS


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="wxverify", description=__doc__)
    p.add_argument("report", nargs="?")
    p.add_argument("root", nargs="?")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--list", action="store_true")
    p.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    a = p.parse_args(argv)
    if a.list or not a.report:
        print("\n".join(sorted(REPORTS)))
        return
    if a.report not in REPORTS or not a.root:
        p.error(f"unknown report {a.report!r} or missing root; use --list")
    spark = SparkSession.builder.appName(f"wxverify-{a.report}").config("spark.ui.enabled", "false").getOrCreate()
    params = {}
    for item in a.param:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    df = REPORTS[a.report](spark, a.root, **params)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)


if __name__ == "__main__":
    main()
