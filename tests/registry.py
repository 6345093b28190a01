"""The library's table jobs that have a reference SQL statement, gathered for the tests."""

from lapsekit.plans import evaluation, experiments, preparation, profiling, requests, retention
from lapsekit.streaming import campaigns

MODULES = [profiling, preparation, evaluation, experiments, retention, requests, campaigns]


def jobs_with_sql():
    out = {}
    for module in MODULES:
        for name in dir(module):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = name[: -len("_SQL")].lower()
            fn = getattr(module, job, None)
            if callable(fn):
                out[job] = (fn, getattr(module, name))
    return out
