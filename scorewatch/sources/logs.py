"""Container log lines in the container runtime's JSON format.

Each line is a JSON object ``{"log": ..., "stream": ..., "time": ...}`` with
an RFC 3339 UTC time.  Lines that do not parse go to a quarantine frame
instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions import requests as rq
from scorewatch.operators.frames import keep_where

RFC_3339 = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"


def parse_container_logs(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine) from rows with a JSON log line.

    Parsed rows keep every other column and add time (timestamp), stream and
    message (the log text without its final newline).
    """
    obj = rq.parse_object(F.col(line_col))
    parsed = lines.withColumn("_obj", obj).select(
        "*",
        F.try_variant_get("_obj", "$.log", "string").alias("_log"),
        F.try_variant_get("_obj", "$.stream", "string").alias("stream"),
        F.try_variant_get("_obj", "$.time", "string").alias("_time"),
    )
    time = F.when(F.col("_time").rlike(RFC_3339), F.col("_time").try_cast("timestamp"))
    typed = parsed.withColumn("time", time)
    ok = F.col("_obj").isNotNull() & F.col("_log").isNotNull() & F.col("time").isNotNull()
    good = keep_where(typed, ok).withColumn("message", F.regexp_replace("_log", "\\n\\z", ""))
    rest = [c for c in lines.columns if c != line_col]
    good = good.select(*rest, "time", "stream", "message")
    bad = keep_where(typed, ~ok).select(*lines.columns)
    return good, bad


def select_namespace(parsed: DataFrame, namespace: str) -> DataFrame:
    """Lines of one namespace (whole-value match)."""
    return parsed.where(F.col("namespace") == namespace)
