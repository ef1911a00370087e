"""Reports for the on-call review: error-rate incidents, and how fast slow requests use up their budget."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.operators import timeseries as ts
from scorewatch.operators.predictions import window_start

PERIOD_S = 300

#: (long window, short window, burn rate that both must exceed), windows in periods of five minutes.
BURN_RULES = ((12, 1, Decimal("14.4")), (72, 6, Decimal("6")))


def incident_report(requests: DataFrame) -> DataFrame:
    """One row per job and run of periods in which its error-rate alarm holds.

    Requests are counted once, by period, instance and handler; all else follows from these counts.
    """
    failed = (F.length("status") == 3) & F.col("status").startswith("5")
    counts = requests.groupBy("job", window_start(F.col("ts"), PERIOD_S).alias("period_start"), "instance", "handler").agg(
        F.count("*").alias("requests"), F.count_if(failed).alias("errors")).persist()
    periods = counts.groupBy("job", "period_start").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))

    by_time = Window.partitionBy("job").orderBy("period_start")
    changes = ts.error_rate_alarm(periods, PERIOD_S).select("job", "period_start", "state")
    # Each period with requests takes the state of the last change up to it.
    last = F.last("change", ignorenulls=True).over(by_time)
    change = F.struct("state", F.col("period_start").alias("started_at"))
    marked = periods.join(changes.select("job", "period_start", change.alias("change")), ["job", "period_start"], "full")
    marked = marked.withColumn("last", last).where("last.state = 'ALARM' and requests is not null")
    inside = marked.select("job", "period_start", "last.started_at", (F.lit(100.0) * F.col("errors") / F.col("requests")).alias("error_percent"))

    peaks = inside.groupBy("job", "started_at").agg(F.max("error_percent").alias("peak_error_percent"))
    details = counts.join(inside.select("job", "period_start", "started_at"), ["job", "period_start"])
    totals = details.groupBy("job", "started_at").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), F.count_distinct(F.when(F.col("errors") > 0, F.col("instance"))).alias("failing_instances"))
    handlers = details.groupBy("job", "started_at", "handler").agg(F.sum("errors").alias("errors"))
    worst = handlers.groupBy("job", "started_at").agg(F.min(F.struct((-F.col("errors")).alias("errors"), "handler"))["handler"].alias("worst_handler"))
    ends = changes.withColumn("ended_at", F.lead("period_start").over(by_time)).where("state = 'ALARM'")
    ends = ends.select("job", F.col("period_start").alias("started_at"), "ended_at")
    key = ["job", "started_at"]
    return ends.join(totals, key).join(peaks, key).join(worst, key).select(
        *key, "ended_at", "requests", "errors", "peak_error_percent", "failing_instances", "worst_handler")


def latency_burn_periods(requests: DataFrame, objective_s: float = 0.25, budget: str = "0.01") -> DataFrame:
    """Per job and five-minute period, requests slower than the objective, and whether the burn-rate alarm holds at its end.

    Periods fill whole hours from the first to the last request of the table.  Requests are read once; the four window
    lengths are sums over the periods.  Requests without a duration don't count.
    """
    timed = F.col("duration_s").isNotNull() & ~F.isnan("duration_s")
    counts = requests.groupBy("job", window_start(F.col("ts"), PERIOD_S).alias("period_start")).agg(
        F.count_if(timed).alias("requests"), F.count_if(timed & (F.col("duration_s") > objective_s)).alias("slow_requests")).persist()
    first, last = counts.agg(*[f(F.date_trunc("hour", "period_start")) for f in (F.min, F.max)]).first()
    hours = F.sequence(F.lit(first), F.lit(last) + F.expr("interval 55 minutes"), F.expr("interval 5 minutes"))
    grid = counts.select("job").distinct().select("job", F.explode(hours).alias("period_start"))
    filled = grid.join(counts, ["job", "period_start"], "left").na.fill(0)

    def exceeds(periods: int, burn_rate: Decimal):
        window = Window.partitionBy("job").orderBy("period_start").rowsBetween(1 - periods, 0)
        # Compared as decimals, so that a share equal to the limit doesn't exceed it.
        return F.sum("slow_requests").over(window) > F.sum("requests").over(window) * F.lit(burn_rate * Decimal(budget))

    alarm = F.lit(False)
    for long, short, burn_rate in BURN_RULES:
        alarm = alarm | (exceeds(long, burn_rate) & exceeds(short, burn_rate))
    return filled.withColumn("alarm", alarm)


def latency_slo_burn(periods: DataFrame, budget: str = "0.01") -> DataFrame:
    """Share of slow requests and burn rate per job and hour, and for how many of its periods the alarm holds."""
    hours = periods.groupBy("job", F.date_trunc("hour", "period_start").alias("hour_start")).agg(
        F.sum("requests").alias("requests"), F.sum("slow_requests").alias("slow_requests"), F.count_if("alarm").cast("int").alias("alarm_periods"))
    share = F.when(F.col("requests") > 0, F.col("slow_requests") / F.col("requests"))
    return hours.select("job", "hour_start", "requests", "slow_requests", share.alias("slow_share"), (share / float(budget)).alias("burn_rate"), "alarm_periods")
