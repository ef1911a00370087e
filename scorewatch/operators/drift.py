"""Drift detection with the Population Stability Index.

The baseline holds, per watched feature, 11 quantile bin edges from the
training features (outer edges are -inf and +inf) and the real share of
training values in each of the 10 bins.  A logged value's bin is the number
of the nine inner edges at or below it, so bins are ``[lo, hi)``, edges may
repeat, and a value on a repeated edge goes to the last bin starting there.
Values and edges are rounded (9 places by default) before comparing, so the
last bit of a sine or cosine cannot move a value across an edge.

PSI compares the logged shares r_i with the baseline shares b_i (0.1 each in
``uniform`` mode, the baseline's own shares in ``empirical`` mode), both
floored at 1e-4 and not renormalised: ``sum((r_i - b_i) * ln(r_i / b_i))``.

Only bin counts are shuffled: a window of any size becomes at most
(features x 10) rows before the report is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewatch.operators.ranking import exact_quantiles
from scorewatch.schemas import DRIFT_FEATURES

N_BINS = 10
PSI_FLOOR = 1e-4
DEFAULT_DIGITS = 9
DRIFT_THRESHOLD = 0.25
MIN_ROWS = 30
QUANTILES = [i / N_BINS for i in range(N_BINS + 1)]

BASELINE_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("bin_edges", T.ArrayType(T.DoubleType())),
        T.StructField("expected", T.ArrayType(T.DoubleType())),
    ]
)


def _rounded(c: Column, digits: int | None) -> Column:
    return F.round(c, digits) if digits is not None else c


def feature_values(
    df: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Long rows (keys..., feature, value) for every non-null, non-NaN feature value."""
    present = [f for f in features if f in df.columns]
    if not present:
        schema = df.select(*keys).schema.add("feature", T.StringType()).add("value", T.DoubleType())
        return df.sparkSession.createDataFrame([], schema)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in present])
    long = df.select(*keys, F.inline(pairs))
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def bin_index(value: Column, edges: Column, digits: int | None = DEFAULT_DIGITS) -> Column:
    """Number of the nine inner edges (edges[1..9]) at or below the rounded value.

    Written as a sum of comparisons rather than a lambda so it stays in
    generated code.
    """
    v = _rounded(value, digits)
    terms = [F.when(F.element_at(edges, k + 1) <= v, 1).otherwise(0) for k in range(1, N_BINS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")


def _feature_order(features: Sequence[str]) -> Column:
    expr = F.lit(len(features))
    for i, f in reversed(list(enumerate(features))):
        expr = F.when(F.col("feature") == f, F.lit(i)).otherwise(expr)
    return expr


def compute_baseline(
    features_df: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    digits: int | None = DEFAULT_DIGITS,
) -> DataFrame:
    """Exact 10-bin quantile baseline per feature: (feature, bin_edges, expected).

    Features with no values get no row; rows come in `features` order.
    """
    values = feature_values(features_df, features)
    q = exact_quantiles(values, "feature", "value", QUANTILES, "_q")
    inner = [_rounded(F.element_at("_q", k + 1), digits) for k in range(1, N_BINS)]
    edges = q.select(
        "feature",
        F.array(F.lit(float("-inf")), *inner, F.lit(float("inf"))).alias("bin_edges"),
    )
    shares = bin_shares(values, edges, digits=digits)
    return (
        edges.join(shares, "feature")
        .select("feature", "bin_edges", "expected")
        .orderBy(_feature_order(list(features)))
    )


def approx_baseline(
    features_df: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    accuracy: int = 10000,
) -> DataFrame:
    """Baseline edges from `percentile_approx` sketches, for tables too large for exact quantiles.

    The sketch merges per partition, so the cost is one pass with a small
    state per feature; rank error is at most about 1/accuracy of n.
    """
    values = feature_values(features_df, features)
    probs = F.array(*[F.lit(p) for p in QUANTILES[1:-1]])
    q = values.groupBy("feature").agg(F.percentile_approx("value", probs, accuracy).alias("_q"))
    return q.select(
        "feature",
        F.concat(F.array(F.lit(float("-inf"))), F.col("_q"), F.array(F.lit(float("inf")))).alias("bin_edges"),
    ).orderBy(_feature_order(list(features)))


def assign_bins(values: DataFrame, baseline: DataFrame, digits: int | None = DEFAULT_DIGITS) -> DataFrame:
    """Add `bin` to long (…, feature, value) rows; features absent from the baseline are dropped.

    The baseline has one row per watched feature, so it is broadcast.
    """
    edges = F.broadcast(baseline.select("feature", F.col("bin_edges").alias("_edges")))
    return values.join(edges, "feature").withColumn("bin", bin_index(F.col("value"), F.col("_edges"), digits)).drop("_edges")


def bin_shares(values: DataFrame, edges: DataFrame, digits: int | None = DEFAULT_DIGITS) -> DataFrame:
    """Per feature, the share of `values` in each of the 10 bins of `edges`: (feature, expected array)."""
    binned = assign_bins(values, edges, digits)
    counts = count_array(binned, ["feature"])
    return counts.select(
        "feature",
        F.transform("_counts", lambda c: c / F.col("_n")).alias("expected"),
    )


def count_array(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the 10 bin counts as an array `_counts` and their total `_n` (partial aggregation first)."""
    sums = [F.count_if(F.col("bin") == i).alias(f"_c{i}") for i in range(N_BINS)]
    agg = binned.groupBy(*keys).agg(*sums)
    total = sum((F.col(f"_c{i}") for i in range(1, N_BINS)), F.col("_c0"))
    return agg.select(*keys, F.array(*[F.col(f"_c{i}") for i in range(N_BINS)]).alias("_counts"), total.alias("_n"))


def psi_expr(counts: Column, n: Column, expected: Column | None = None) -> Column:
    """PSI of 10 bin counts against expected shares (0.1 each when `expected` is None)."""
    total = None
    for i in range(N_BINS):
        r = F.greatest(F.element_at(counts, i + 1) / n, F.lit(PSI_FLOOR))
        b = F.lit(0.1) if expected is None else F.element_at(expected, i + 1)
        b = F.greatest(b, F.lit(PSI_FLOOR))
        term = (r - b) * F.log(r / b)
        total = term if total is None else total + term
    return total


def feature_psi(
    binned: DataFrame,
    baseline: DataFrame,
    keys: Sequence[str] = (),
    mode: str = "uniform",
) -> DataFrame:
    """PSI per (keys…, feature) from binned long rows: columns keys…, feature, n_values, psi."""
    counts = count_array(binned, [*keys, "feature"])
    if mode == "uniform":
        psi = psi_expr(F.col("_counts"), F.col("_n"))
        out = counts
    elif mode == "empirical":
        out = counts.join(F.broadcast(baseline.select("feature", F.col("expected").alias("_exp"))), "feature")
        psi = psi_expr(F.col("_counts"), F.col("_n"), F.col("_exp"))
    else:
        raise ValueError(f"unknown PSI mode {mode!r}")
    return out.select(*keys, "feature", F.col("_n").cast("long").alias("n_values"), psi.alias("psi"))


def bin_distribution(binned: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count and share of values per bin, all 10 bins of every feature with a value."""
    counts = count_array(binned, [*keys, "feature"])
    return counts.select(
        *keys,
        "feature",
        F.posexplode("_counts").alias("bin", "n_values"),
        "_n",
    ).select(
        *keys,
        "feature",
        F.col("bin").cast("int"),
        F.col("n_values").cast("long"),
        (F.col("n_values") / F.col("_n")).alias("share"),
    )


def drift_reports(
    psi: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    features: Sequence[str] = DRIFT_FEATURES,
    min_rows: int = MIN_ROWS,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """One report per key: status, reason, sample size, PSI map, worst feature and its PSI.

    `psi` has (keys…, feature, psi); `sizes` has (keys…, sample_size) for
    every key to report.  Fewer than `min_rows` rows: 'skipped' /
    'insufficient_data'.  No feature with values: 'skipped' / 'no_features'.
    Otherwise 'drift_detected' when the largest PSI is strictly above
    `threshold`, else 'ok'; ties go to the earlier feature in `features`.
    """
    order = _feature_order(list(features))
    per_key = psi.withColumn("_ord", order).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("_ord", "feature", "psi"))).alias("_entries"),
        F.max(F.struct(F.col("psi"), -F.col("_ord"), F.col("feature"))).alias("_worst"),
    )
    if not keys:
        raise ValueError("drift_reports needs at least one key column")
    cond = None
    for k in keys:
        c = sizes[k].eqNullSafe(per_key[k])
        cond = c if cond is None else cond & c
    joined = sizes.join(per_key, cond, "left")
    joined = joined.select(*[sizes[k] for k in keys], "sample_size", "_entries", "_worst")
    insufficient = F.col("sample_size") < min_rows
    no_features = F.col("_entries").isNull() | (F.size("_entries") == 0)
    skipped = insufficient | no_features
    psi_map = F.map_from_entries(F.transform("_entries", lambda e: F.struct(e["feature"], e["psi"])))
    max_psi = F.col("_worst.psi")
    return joined.select(
        *keys,
        F.when(skipped, F.lit("skipped"))
        .when(max_psi > threshold, F.lit("drift_detected"))
        .otherwise(F.lit("ok"))
        .alias("status"),
        F.when(insufficient, F.lit("insufficient_data")).when(no_features, F.lit("no_features")).alias("reason"),
        F.col("sample_size").cast("long"),
        F.when(~skipped, psi_map).alias("psi_scores"),
        F.when(~skipped, F.col("_worst.feature")).alias("max_drift_feature"),
        F.when(~skipped, max_psi).alias("max_psi"),
    )


def severity_band(value: Column, yellow: float = 0.1, red: float = 0.25) -> Column:
    """'green', 'yellow' or 'red'; each band starts at its own threshold."""
    return (
        F.when(value >= red, F.lit("red"))
        .when(value >= yellow, F.lit("yellow"))
        .when(value.isNotNull(), F.lit("green"))
    )


def write_baseline_document(baseline: DataFrame, path: str) -> None:
    """Write the baseline as a JSON document: one object per feature with its bin edges and shares."""
    baseline.coalesce(1).write.json(path)


def read_baseline_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a baseline document; edges written as bare or quoted Infinity both load as doubles."""
    return spark.read.schema(BASELINE_SCHEMA).option("allowNonNumericNumbers", "true").json(path)
