"""Jobs that carry reference SQL, by job name, for the jobs' own tests."""

from __future__ import annotations

from collections.abc import Callable

from featurelab.plans import audit, classes, comparison, distributions, ingest, landing, logs, scores


def with_reference_sql() -> dict[str, tuple[Callable, str]]:
    """Job name -> (job function, DuckDB SQL over views named after the tables)."""
    out = {}
    for module in (classes, audit, distributions, comparison, scores, logs, ingest, landing):
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[:-4].lower(), None)
                if callable(job):
                    out[name[:-4].lower()] = (job, getattr(module, name))
    return out


def jobs() -> dict[str, Callable]:
    """Every job by name: public functions of the plan modules taking (spark, tables_dir)."""
    import inspect

    from featurelab.plans import modelling, publish, reports, streams

    out = {}
    for module in (classes, audit, distributions, comparison, scores, logs, ingest, landing, modelling, publish, reports,
                   streams):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                out[name] = fn
    return out
