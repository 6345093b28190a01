"""Run one job over a folder of tables: ``python -m lapsekit JOB TABLES_DIR [OUTPUT]``.

The result is shown (first rows) or, with OUTPUT, written there as Parquet.
``python -m lapsekit list`` prints the available jobs.
"""

from __future__ import annotations

import inspect
import sys

from lapsekit.plans import (
    evaluation,
    experiments,
    exports,
    modeling,
    preparation,
    profiling,
    requests,
    retention,
    training,
    tuning,
)
from lapsekit.session import local_session
from lapsekit.streaming import campaigns, requests as stream_requests

MODULES = [profiling, preparation, evaluation, experiments, exports, retention, requests, modeling, training, tuning,
           campaigns, stream_requests]


def jobs() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str]) -> int:
    available = jobs()
    if not argv or argv[0] in ("list", "-h", "--help"):
        print("\n".join(sorted(available)))
        return 0
    name, tables_dir = argv[0], argv[1]
    if name not in available:
        print(f"unknown job {name!r}; run 'python -m lapsekit list'", file=sys.stderr)
        return 2
    spark = local_session()
    df = available[name](spark, tables_dir)
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main(sys.argv[1:]))
