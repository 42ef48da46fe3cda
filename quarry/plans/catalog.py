"""Every named job of the library, for lookup by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import (analytics_jobs, index_jobs, log_jobs, model_jobs, session_jobs, shopper_jobs, stream_jobs,
                          text_jobs, vehicle_jobs)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = [text_jobs, log_jobs, session_jobs, vehicle_jobs, index_jobs, analytics_jobs, stream_jobs,
            model_jobs, shopper_jobs]


def jobs() -> dict[str, Job]:
    """Name to job function, for every public ``(spark, tables)`` function of the plan modules."""
    out: dict[str, Job] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__
                    and list(getattr(fn, "__annotations__", {}).keys())[:2] == ["spark", "tables"]):
                out[name] = fn
    return dict(sorted(out.items()))
