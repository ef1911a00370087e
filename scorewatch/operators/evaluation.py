"""Model evaluation: splits, scaling statistics, classification metrics and ROC areas.

The exact ROC area groups rows by distinct score first, so a score shared by
a third of the rows is one row, then finds each score's cumulative negatives
with the distributed running total (no single-task window).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.ranking import rank_rows, running_total, with_tiebreak


def stratified_split(
    df: DataFrame,
    label_col: str = "is_fraud",
    validation_share: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Add `split` ('train' or 'validation') so each class sends round(share * n) rows to validation.

    Rows are ordered by a seeded hash of their content, so the choice depends
    only on the seed and the rows; copies of a row are interchangeable and a
    scan-time tiebreak spreads them over buckets.
    """
    content = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    keyed = with_tiebreak(df.withColumn("_h", content), "_tb")
    ranked = rank_rows(keyed, ["_h", "_tb"], [label_col], "_rank")
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n"))
    quota = F.round(F.lit(validation_share) * F.col("_n")).cast("long")
    joined = ranked.join(sizes, ranked[label_col].eqNullSafe(sizes[label_col])).drop(sizes[label_col])
    return joined.withColumn(
        out, F.when(F.col("_rank") <= quota, F.lit("validation")).otherwise(F.lit("train"))
    ).drop("_h", "_tb", "_rank", "_n")


def fit_scaler(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column's non-null values (a deviation of 0 becomes 1).

    One aggregation pass; only 2 numbers per column reach the driver.
    """
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    stats = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        stats[c] = (m, 1.0 if s == 0.0 else s)
    return stats


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Replace each scaled column by (x - mean) / deviation; nulls stay null."""
    scaled = {
        c: ((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) if m is not None else F.lit(None).cast("double")
        for c, (m, s) in stats.items()
    }
    return df.withColumns(scaled)


def classification_metrics(df: DataFrame, label_col: str, flag_col: str) -> DataFrame:
    """n_rows, accuracy, precision, recall and F1 of a 0/1 flag; zero denominators give 0.

    Labels other than 1 count as 0.
    """
    y = F.col(label_col) == 1
    p = F.col(flag_col) == 1
    agg = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    )

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        F.col("n").alias("n_rows"),
        ratio(F.col("n") - F.col("fp") - F.col("fn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, F.lit(0.0))
        .otherwise(F.lit(2.0) * precision * recall / (precision + recall))
        .alias("f1"),
    )


def score_rows(df: DataFrame, score_cols: Sequence[str], label_col: str) -> DataFrame:
    """Long (score_column, score, label) rows with a 0/1 label and a score that is neither null nor NaN."""
    pairs = F.array(*[F.struct(F.lit(c).alias("score_column"), F.col(c).cast("double").alias("score")) for c in score_cols])
    long = df.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).alias("label"), F.inline(pairs))
    return long.where(F.col("score").isNotNull() & ~F.isnan("score"))


def roc_auc(rows: DataFrame, key: str = "score_column") -> DataFrame:
    """Exact tie-aware ROC area per key from (key, score, label) rows: key, n_pos, n_neg, roc_auc.

    For each distinct score with p positives, q negatives and c negatives at
    or below it: AUC = sum(p * (c - q / 2)) / (P * N); null when P or N is 0.
    """
    per_score = rows.groupBy(key, "score").agg(
        F.count_if(F.col("label") == 1).alias("_p"),
        F.count_if(F.col("label") == 0).alias("_q"),
    )
    cum = running_total(per_score, ["score"], [key], F.col("_q"), "_c")
    return _auc_from_counts(cum, key)


def _auc_from_counts(cum: DataFrame, key: str) -> DataFrame:
    agg = cum.groupBy(key).agg(
        F.sum("_p").alias("n_pos"),
        F.sum("_q").alias("n_neg"),
        F.sum(F.col("_p") * (F.col("_c") - F.col("_q") / F.lit(2.0))).alias("_area"),
    )
    return agg.select(
        key,
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_area") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias(
            "roc_auc"
        ),
    )


def approx_roc_auc(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str,
    n_bins: int = 250,
    accuracy: int = 5000,
) -> DataFrame:
    """ROC area from scores binned at approximate quantiles; pairs in one bin count half.

    Edges come from one `percentile_approx` pass; each bin then holds at most
    about 1/n_bins of the rows, which bounds the error by about 1/(2*n_bins).
    A heavily repeated value becomes its own bin and stays exact.
    """
    labelled = df.where(F.col(label_col).isin(0, 1))
    probs = [i / n_bins for i in range(1, n_bins)]
    sketch = labelled.agg(
        *[
            F.percentile_approx(F.when(~F.isnan(c), F.col(c).cast("double")), F.array(*[F.lit(p) for p in probs]), accuracy).alias(c)
            for c in score_cols
        ]
    ).first()
    splits = []
    for c in score_cols:
        edges = sorted({e for e in (sketch[c] or []) if e is not None}) or [0.0]
        splits.append([float("-inf")] + edges + [float("inf")])
    clean = labelled.select(
        F.col(label_col).alias("label"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in score_cols],
    )
    bucketizer = Bucketizer(
        inputCols=list(score_cols),
        outputCols=[f"_b_{c}" for c in score_cols],
        splitsArray=splits,
        handleInvalid="keep",
    )
    binned = bucketizer.transform(clean)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("score_column"), F.col(f"_b_{c}").alias("score"), F.isnan(c).alias("_bad"))
            for c in score_cols
        ]
    )
    rows = binned.select("label", F.inline(pairs)).where(~F.col("_bad")).drop("_bad")
    return every_column(roc_auc(rows), score_cols)


def every_column(areas: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """`areas` with a row for each score column; one without labelled scores has no area."""
    names = areas.sparkSession.createDataFrame([(c,) for c in score_cols], "score_column string")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_pos", "n_neg")]
    return names.join(areas, "score_column", "left").select("score_column", *counts, "roc_auc")
