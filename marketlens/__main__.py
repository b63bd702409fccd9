"""Run one report or job and store its result.

    python -m marketlens plans.revenue:revenue_monthly_kpis /data/tables /data/out/kpis \\
        [--format parquet|csv] [--master local[8]] [--param cutoff=2023-01-01]

The function is named as ``module:function`` below the package; parameters
are passed as keyword arguments and parsed like the parameter's default
(text, integer, number or ISO date).
"""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect

from marketlens.session import build_session
from marketlens.sources.sinks import export_csv, replace_table


def _value(text: str, default=None):
    """Parse ``text`` like the parameter's default: text, integer, number or ISO date."""
    if isinstance(default, str):
        return text
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(text)
    if isinstance(default, float):
        return float(text)
    for parse in (int, dt.date.fromisoformat):
        try:
            return parse(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    ap.add_argument("function", help="module:function below marketlens, e.g. plans.ads:ads_daily_kpis")
    ap.add_argument("root", help="folder holding the input tables")
    ap.add_argument("out", help="folder to write the result to (replaced)")
    ap.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    ap.add_argument("--master", default=None)
    ap.add_argument("--param", action="append", default=[], help="name=value, repeatable")
    args = ap.parse_args(argv)
    module_name, fn_name = args.function.split(":")
    fn = getattr(importlib.import_module(f"marketlens.{module_name}"), fn_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(args.master)
    defaults = {k: p.default for k, p in inspect.signature(fn).parameters.items()}
    df = fn(spark, args.root, **{k: _value(v, defaults.get(k)) for k, v in params.items()})
    if args.format == "csv":
        export_csv(df, args.out)
    else:
        replace_table(df, args.out)


if __name__ == "__main__":
    main()
