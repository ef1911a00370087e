"""Logged predictions against what banks reported later: a payment is fraud while a chargeback for fraud stands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewatch.operators.predictions import unique_predictions
from scorewatch.schemas import MODEL_INPUTS

MONEY = "decimal(28,2)"


def standing_fraud(chargebacks: DataFrame) -> DataFrame:
    """(prediction_id, disputed_usd) for each payment with a fraud case that the bank hasn't taken back.

    Each case counts once, however often its rows are repeated.  Cases without an amount add 0.
    """
    opened = F.when((F.col("status") == "opened") & (F.col("reason") == "fraud"), F.struct("prediction_id", "amount_usd"))
    cases = chargebacks.groupBy("case_id").agg(F.max(opened).alias("opened"), F.bool_or(F.col("status") == "reversed").alias("reversed"))
    standing = cases.where("opened is not null and not reversed").select("opened.*")
    return standing.groupBy("prediction_id").agg(F.sum(F.coalesce("amount_usd", F.lit(0))).cast(MONEY).alias("disputed_usd"))


def labelled(log: DataFrame, chargebacks: DataFrame, columns: list[str]) -> DataFrame:
    """Each logged prediction once, with `columns`, is_fraud and disputed_usd (0 for honest payments)."""
    predictions = unique_predictions(log.select("prediction_id", *columns))
    joined = predictions.join(standing_fraud(chargebacks), "prediction_id", "left")
    money = F.coalesce("disputed_usd", F.lit(0).cast(MONEY))
    return joined.select("prediction_id", *columns, F.col("disputed_usd").isNotNull().alias("is_fraud"), money.alias("disputed_usd"))


def usable_rows(rows: DataFrame) -> DataFrame:
    """Labelled predictions to train and measure on: the served score and all model inputs are finite; is_fraud is 0 or 1."""
    finite = F.lit(True)
    for c in ["fraud_probability", *MODEL_INPUTS]:
        finite = finite & (F.abs(F.col(c).cast("double")) < float("inf"))  # false for NaN, which sorts last
    return rows.where(finite).withColumn("is_fraud", F.col("is_fraud").cast("int"))


def decision_changes(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Predictions and disputed money by served flag, challenger's flag and outcome; all eight combinations."""
    keys = ["served_flagged", "challenger_flagged", "is_fraud"]
    counts = rows.groupBy(
        (F.col("fraud_probability") >= threshold).alias("served_flagged"),
        (F.col("challenger_probability") >= threshold).alias("challenger_flagged"),
        (F.col("is_fraud") == 1).alias("is_fraud"),
    ).agg(F.count("*").alias("n_predictions"), F.sum("disputed_usd").alias("disputed_usd"))
    grid = rows.sparkSession.range(8).select(*[(F.col("id").bitwiseAND(1 << i) > 0).alias(k) for i, k in enumerate(keys)])
    money = F.coalesce("disputed_usd", F.lit(0)).cast(MONEY).alias("disputed_usd")
    return grid.join(counts, keys, "left").select(*keys, F.coalesce("n_predictions", F.lit(0)).cast("long").alias("n_predictions"), money)


def _ratio(part: str, *others: str) -> Column:
    whole = sum((F.col(c) for c in others), F.col(part))
    return F.when(whole > 0, F.col(part) / whole).otherwise(0.0)


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds precision and recall, 0 where nothing was flagged or nothing was fraud."""
    return counts.withColumns({
        "precision": _ratio("true_positives", "false_positives"),
        "recall": _ratio("true_positives", "false_negatives"),
    })


def live_quality(rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Precision, recall and missed fraud money per UTC day and variant of labelled predictions (ts, variant, fraud_probability)."""
    flagged = (F.col("fraud_probability") >= threshold) & ~F.isnan("fraud_probability")
    fraud = F.col("is_fraud")
    groups = rows.groupBy(F.to_date("ts").alias("day"), F.coalesce("variant", F.lit("unknown")).alias("variant"))
    counts = groups.agg(
        F.count("*").alias("n_predictions"),
        F.count_if(flagged & fraud).alias("true_positives"),
        F.count_if(flagged & ~fraud).alias("false_positives"),
        F.count_if(~flagged & fraud).alias("false_negatives"),
        F.sum(F.when(~flagged, F.col("disputed_usd")).otherwise(0)).cast(MONEY).alias("missed_usd"),
    )
    return with_rates(counts).select("day", "variant", "n_predictions", "true_positives", "false_positives", "false_negatives", "precision", "recall", "missed_usd")


def threshold_review(rows: DataFrame) -> DataFrame:
    """The same measures over all labelled predictions at each flagging threshold 0.00, 0.01, ... 1.00.

    One pass sorts the predictions into 102 steps by the highest threshold that flags them; sums from the top follow.
    """
    score = F.col("fraud_probability")
    # 0.29 * 100 is just below 29, so the nearest step is tried by dividing, which gives the threshold as it is written.
    nearest = F.least(F.round(score * 100), F.lit(100.0))
    step = F.when(F.isnan(score) | (score < 0), -1).otherwise(F.when(score >= nearest / 100, nearest).otherwise(nearest - 1))
    steps = rows.groupBy(step.cast("long").alias("step")).agg(
        F.count("*").alias("n"), F.count_if("is_fraud").alias("fraud"), F.sum("disputed_usd").alias("usd"))
    grid = rows.sparkSession.range(-1, 101).withColumnRenamed("id", "step").join(steps, "step", "left").na.fill(0)
    # A row for each threshold and one for predictions that none flags.
    from_top, everything = Window.partitionBy(F.lit(0)).orderBy(F.desc("step")), Window.partitionBy(F.lit(0))
    counts = grid.select(
        (F.col("step") / F.lit(100)).cast("decimal(3,2)").alias("threshold"), "step",
        F.sum("n").over(from_top).alias("n_flagged"),
        F.sum("fraud").over(from_top).alias("true_positives"),
        (F.sum("n").over(from_top) - F.sum("fraud").over(from_top)).alias("false_positives"),
        (F.sum("fraud").over(everything) - F.sum("fraud").over(from_top)).alias("false_negatives"),
        (F.sum("usd").over(everything) - F.sum("usd").over(from_top)).cast(MONEY).alias("missed_usd"),
    )
    return with_rates(counts.where("step >= 0")).select("threshold", "n_flagged", "true_positives", "false_positives", "false_negatives", "precision", "recall", "missed_usd")
