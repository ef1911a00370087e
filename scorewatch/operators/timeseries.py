"""Service metrics as DataFrame operators: counters, rates, ratios, histogram quantiles and alarms.

Samples are long rows ``(name, ts, value, labels…)``.  A rate is evaluated at
epoch-aligned times t over the range (t - range, t]: each sample is copied to
the range / step evaluation times whose range holds it, and all per-range work
is keyed by (series, t).  That bounds every group by the samples of one series
in one range, so a series holding a large share of all samples is still
split across many tasks.

Alarms evaluate a dense period grid per key; the grid grows with the time
span, not with the data, and is built from a `sequence` per key rather than a
cross join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.operators.predictions import window_start
from scorewatch.schemas import SERIES_LABELS

SERIES_KEYS = SERIES_LABELS + ["le"]


def full_match(value: Column, pattern: str) -> Column:
    """True when the whole value matches `pattern` (a null label counts as the empty string)."""
    return F.coalesce(value, F.lit("")).rlike(rf"\A(?:{pattern})\z")


def select_series(
    samples: DataFrame,
    name: str | None = None,
    equals: dict[str, str] | None = None,
    matches: dict[str, str] | None = None,
) -> DataFrame:
    """Samples of metric `name` whose labels equal `equals` and fully match the regexes in `matches`."""
    cond = F.lit(True)
    if name is not None:
        cond = cond & (F.col("name") == name)
    for label, value in (equals or {}).items():
        cond = cond & (F.coalesce(F.col(label), F.lit("")) == F.lit(value))
    for label, pattern in (matches or {}).items():
        cond = cond & full_match(F.col(label), pattern)
    return samples.where(cond)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def last_sample_micros(samples: DataFrame) -> int | None:
    """Epoch microseconds of the newest non-NaN sample (one scalar to the driver)."""
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return clean.agg(F.max(_micros(F.col("ts")))).first()[0]


def counter_rate(
    samples: DataFrame,
    range_s: int = 300,
    step_s: int = 300,
    series: Sequence[str] = SERIES_KEYS,
    last_us: int | None = None,
) -> DataFrame:
    """Per-second increase of each counter series at every step over (t - range, t].

    Repeated (series, ts) samples count once with the larger value; NaN is
    left out.  A drop is a counter reset and contributes the new value.  The
    increase is extrapolated to the range edges: each gap is kept when under
    1.1 times the average sample spacing, else half a spacing, and with a
    positive increase the start gap is at most span * first / increase.
    Times run from the first to the last sample (or to `last_us`, epoch
    microseconds, when several selections share one time grid); a range
    needs two samples.  Returns series labels, t and rate.
    """
    series = list(series)
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    points = clean.groupBy(*series, "ts").agg(F.max("value").alias("value"))
    if last_us is None:
        last_us = last_sample_micros(points)
    if last_us is None:
        return points.select(*series, F.col("ts").alias("t"), F.lit(None).cast("double").alias("rate")).limit(0)
    step_us, range_us = step_s * 1_000_000, range_s * 1_000_000
    copies = math.ceil(range_s / step_s)
    us = _micros(F.col("ts"))
    first_t = F.ceil(us / F.lit(step_us)).cast("long") * F.lit(step_us)
    ts_list = F.array(*[first_t + F.lit(k * step_us) for k in range(copies)])
    placed = points.select(*series, "ts", "value", F.explode(ts_list).alias("_t")).where(
        (F.col("_t") - F.lit(range_us) < us) & (F.col("_t") <= F.lit(last_us))
    )
    w = Window.partitionBy(*series, "_t").orderBy("ts")
    prev = F.lag("value").over(w)
    stepped = placed.withColumn(
        "_delta", F.when(prev.isNull(), F.lit(0.0)).when(F.col("value") < prev, F.col("value")).otherwise(F.col("value") - prev)
    )
    per_range = stepped.groupBy(*series, "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("_delta").alias("_inc"),
        F.min(_micros(F.col("ts"))).alias("_s1"),
        F.max(_micros(F.col("ts"))).alias("_sn"),
        F.min_by("value", "ts").alias("_v1"),
    ).where(F.col("_n") >= 2)
    sec = F.lit(1e6)
    span = (F.col("_sn") - F.col("_s1")) / sec
    avg = span / (F.col("_n") - 1)
    start_gap = (F.col("_s1") - (F.col("_t") - F.lit(range_us))) / sec
    end_gap = (F.col("_t") - F.col("_sn")) / sec
    start_gap = F.when(start_gap < avg * 1.1, start_gap).otherwise(avg / 2)
    start_gap = F.when(F.col("_inc") > 0, F.least(start_gap, span * F.col("_v1") / F.col("_inc"))).otherwise(start_gap)
    end_gap = F.when(end_gap < avg * 1.1, end_gap).otherwise(avg / 2)
    rate = F.col("_inc") * (span + start_gap + end_gap) / span / F.lit(float(range_s))
    return per_range.select(*series, F.timestamp_micros(F.col("_t")).alias("t"), rate.alias("rate"))


def sum_rates(rates: DataFrame, by: Sequence[str], out: str) -> DataFrame:
    """Sum per-series rates by `by` and t (rates are taken per series first, so resets never lower a sum)."""
    return rates.groupBy(*by, "t").agg(F.sum("rate").alias(out))


def series_ratio(numerator: DataFrame, denominator: DataFrame, keys: Sequence[str], num_col: str, den_col: str, out: str) -> DataFrame:
    """num / den for two aggregated series sharing labels and time; rows exist only where both do and den > 0."""
    joined = numerator.join(denominator, list(keys)).where(F.col(den_col) > 0)
    return joined.withColumn(out, F.try_divide(F.col(num_col), F.col(den_col)))


def error_percent(rates: DataFrame, error_pattern: str = "5..") -> DataFrame:
    """100 * rate of error series / rate of all series, per job and t, only where an error series has a rate."""
    is_err = full_match(F.col("status"), error_pattern)
    agg = rates.groupBy("job", "t").agg(
        F.sum(F.when(is_err, F.col("rate")).otherwise(F.lit(0.0))).alias("_err"),
        F.count_if(is_err).alias("_n_err"),
        F.sum("rate").alias("_total"),
    )
    return agg.where((F.col("_n_err") > 0) & (F.col("_total") > 0)).select(
        "job", "t", (F.lit(100.0) * F.col("_err") / F.col("_total")).alias("error_percent")
    )


def histogram_quantiles(bucket_rates: DataFrame, by: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """Quantiles interpolated from cumulative bucket sums per (by…, t).

    Sums per bound are made non-decreasing with a running maximum.  A group
    needs a +Inf bucket; with a zero +Inf sum every quantile is null.  A rank
    that lands in the +Inf bucket returns the highest finite bound.  One pass
    computes every requested quantile.
    """
    sums = bucket_rates.groupBy(*by, "t", "le").agg(F.sum("rate").alias("v"))
    grouped = sums.groupBy(*by, "t").agg(F.array_sort(F.collect_list(F.struct("le", "v"))).alias("_b"))
    grouped = grouped.where(F.exists("_b", lambda x: x["le"] == F.lit(float("inf"))))
    cum = F.transform(
        "_b",
        lambda x, i: F.struct(
            x["le"].alias("le"),
            F.aggregate(F.slice("_b", 1, i + 1), F.lit(0.0), lambda acc, y: F.greatest(acc, y["v"])).alias("c"),
            (i + 1).alias("i"),
        ),
    )
    g = grouped.select(*by, "t", cum.alias("_c"))
    total = F.element_at("_c", -1)["c"]
    finite = F.filter("_c", lambda x: x["le"] != F.lit(float("inf")))

    def quantile(q: float) -> Column:
        rank = F.lit(q) * total
        hit = F.try_element_at(F.filter("_c", lambda x: x["c"] >= rank), F.lit(1))
        idx = hit["i"]
        prev = F.when(idx > 1, F.element_at("_c", idx - 1))
        lower = F.coalesce(prev["le"], F.lit(0.0))
        prev_c = F.coalesce(prev["c"], F.lit(0.0))
        interp = lower + (hit["le"] - lower) * (rank - prev_c) / (hit["c"] - prev_c)
        value = F.when(hit["le"] == F.lit(float("inf")), F.try_element_at(finite, F.lit(-1))["le"]).otherwise(interp)
        return F.when(total > 0, value)

    cols = [quantile(q).alias(f"p{round(q * 100):d}") for q in quantiles]
    return g.select(*by, "t", *cols)


def pod_count(samples: DataFrame, step_s: int = 300, series: Sequence[str] = ("job", "instance", "namespace", "pod")) -> DataFrame:
    """Live series per namespace at every step: the latest sample in (t - step, t] exists and is not NaN."""
    series = list(series)
    bounds = samples.agg(F.max(_micros(F.col("ts")))).first()
    if bounds[0] is None:
        return samples.select("namespace", F.col("ts").alias("t"), F.lit(0).cast("long").alias("pods")).limit(0)
    step_us = step_s * 1_000_000
    us = _micros(F.col("ts"))
    t = F.ceil(us / F.lit(step_us)).cast("long") * F.lit(step_us)
    placed = samples.select(*series, "ts", "value", t.alias("_t")).where(F.col("_t") <= F.lit(bounds[0]))
    latest = placed.groupBy(*series, "_t").agg(F.max_by(F.struct(F.isnan("value").alias("stale")), F.col("ts")).alias("_l"))
    live = latest.where(~F.col("_l.stale"))
    return live.groupBy("namespace", F.timestamp_micros(F.col("_t")).alias("t")).agg(F.count(F.lit(1)).alias("pods"))


def dense_periods(values: DataFrame, keys: Sequence[str], period_s: int) -> DataFrame:
    """Every (key, period_start) on the grid from the earliest to the latest period of `values`.

    `values` has keys… and period_start; the grid has the same first and last
    period for every key.
    """
    bounds = values.agg(F.min(_micros(F.col("period_start"))), F.max(_micros(F.col("period_start")))).first()
    step = period_s * 1_000_000
    grid = values.select(*keys).distinct().select(
        *keys,
        F.explode(F.sequence(F.lit(bounds[0]), F.lit(bounds[1]), F.lit(step))).alias("_p"),
    )
    return grid.select(*keys, F.timestamp_micros("_p").alias("period_start"))


def alarm_changes(periods: DataFrame, keys: Sequence[str], breach: Column, periods_to_alarm: int, value_col: str) -> DataFrame:
    """State changes of an M-of-M alarm over a dense period grid.

    A period without data does not breach.  The state is ALARM when the last
    `periods_to_alarm` periods all breach, else OK, and OK before the first
    period.  Returns keys…, period_start, state and the period's value, one
    row per change.
    """
    order = Window.partitionBy(*keys).orderBy("period_start")
    frame = order.rowsBetween(-(periods_to_alarm - 1), Window.currentRow)
    b = F.coalesce(breach, F.lit(False)).cast("int")
    with_state = periods.withColumn("_b", b).withColumn(
        "state",
        F.when(
            (F.sum("_b").over(frame) == periods_to_alarm) & (F.count(F.lit(1)).over(frame) == periods_to_alarm),
            F.lit("ALARM"),
        ).otherwise(F.lit("OK")),
    )
    changed = with_state.withColumn("_prev", F.coalesce(F.lag("state").over(order), F.lit("OK")))
    return changed.where(F.col("state") != F.col("_prev")).select(*keys, "period_start", "state", value_col)


def error_rate_periods(requests: DataFrame, period_s: int = 300) -> DataFrame:
    """Requests and 5xx errors per job and period (only periods with requests)."""
    is_err = (F.length("status") == 3) & F.col("status").startswith("5")
    return requests.groupBy("job", window_start(F.col("ts"), period_s).alias("period_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_err).alias("errors"),
    )


def error_rate_alarm(period_counts: DataFrame, period_s: int = 300, threshold_pct: float = 1.0, periods_to_alarm: int = 2) -> DataFrame:
    """Error-rate alarm changes per job from per-period request and error counts."""
    grid = dense_periods(period_counts, ["job"], period_s)
    filled = grid.join(period_counts, ["job", "period_start"], "left").withColumn(
        "error_percent", F.lit(100.0) * F.col("errors") / F.col("requests")
    )
    return alarm_changes(filled, ["job"], F.col("error_percent") > threshold_pct, periods_to_alarm, "error_percent")


def cpu_alarms(samples: DataFrame, period_s: int = 60) -> DataFrame:
    """Scale-out (mean > 70 for 2 periods) and scale-in (mean < 20 for 3 periods) alarm changes per job."""
    clean = samples.where(F.col("value").isNotNull() & ~F.isnan("value"))
    points = clean.groupBy("job", "pod", "ts").agg(F.max("value").alias("value"))
    per = points.groupBy("job", window_start(F.col("ts"), period_s).alias("period_start")).agg(F.avg("value").alias("value"))
    grid = dense_periods(per, ["job"], period_s)
    filled = grid.join(per, ["job", "period_start"], "left").cache()
    high = alarm_changes(filled, ["job"], F.col("value") > 70, 2, "value").withColumn("alarm", F.lit("high_cpu"))
    low = alarm_changes(filled, ["job"], F.col("value") < 20, 3, "value").withColumn("alarm", F.lit("low_cpu"))
    return high.unionByName(low).select("job", "alarm", "period_start", "state", "value")


# Upper bounds (seconds) of the latency histogram the services expose.
LATENCY_BOUNDS = [0.1, 0.5, 1.0]


def http_metrics(requests: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS) -> DataFrame:
    """Per-series request counters and cumulative latency buckets at the end of every active minute.

    Requests are first counted per (series, minute); the running totals then
    run over minutes of one series, a group bounded by the time span.
    """
    series = ["job", "instance", "handler", "method", "status"]
    d = F.col("duration_s")
    per_minute = requests.groupBy(*series, window_start(F.col("ts"), 60).alias("_m")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(d).alias("_dc"),
        F.sum(d).alias("_ds"),
        *[F.count_if(d <= b).alias(f"_b{i}") for i, b in enumerate(bounds)],
    )
    w = Window.partitionBy(*series).orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    names = [f"bucket_{str(b).replace('.', '_')}" for b in bounds]
    return per_minute.select(
        *series,
        (F.col("_m") + F.expr("INTERVAL 60 SECONDS")).alias("ts"),
        F.sum("_n").over(w).alias("requests_total"),
        F.sum("_dc").over(w).alias("duration_count"),
        F.coalesce(F.sum("_ds").over(w), F.lit(0.0)).alias("duration_sum"),
        *[F.sum(f"_b{i}").over(w).alias(n) for i, n in enumerate(names)],
    )


def approx_latency_percentiles(requests: DataFrame, quantiles: Sequence[float] = (0.5, 0.95, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate duration percentiles per job and UTC hour from mergeable sketches (no buckets needed)."""
    d = F.col("duration_s")
    agg = requests.where(d.isNotNull() & ~F.isnan(d)).groupBy("job", window_start(F.col("ts"), 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(d, F.array(*[F.lit(q) for q in quantiles]), accuracy).alias("_q"),
    )
    return agg.select("job", "hour", "n", *[F.col("_q")[i].alias(f"p{round(q * 100):d}") for i, q in enumerate(quantiles)])
