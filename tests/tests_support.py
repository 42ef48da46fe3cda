"""Builders of small made-up inputs shared by several tests."""

from __future__ import annotations

from quarry.schemas import EVENT_LOG_FIELDS


def log_rows(spark, events, time="2017-09-26 16:08:11.000000"):
    """A raw click log of (user, event[, vin[, time]]) tuples with fixed vehicle fields."""
    rows = []
    for e in events:
        user, event = e[0], e[1]
        vin = e[2] if len(e) > 2 else "V1"
        t = e[3] if len(e) > 3 else time
        rows.append((user, event, t, "Austin", vin, "Used", "2012", "Make", "Model", "LX", "Sedan", "",
                     "5000", "1000", "t", "A:B", "dt=2017-09-26/events-0000.tsv"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in EVENT_LOG_FIELDS + ["source_file"]))
