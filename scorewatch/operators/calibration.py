"""What served scores are worth by later chargebacks: calibration per variant, and whether a canary ranks fraud better.

Both start from counts per distinct score, so a score that a third of the predictions share is one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.ranking import running_total

BLOCK_COLUMNS = ["variant", "score_from", "score_to", "n_predictions", "n_fraud"]
BLOCK_SCHEMA = "variant string, score_from double, score_to double, n_predictions long, n_fraud long"

CANARY_TEST_SCHEMA = (
    "stable_n long, stable_fraud long, stable_roc_auc double, canary_n long, canary_fraud long, canary_roc_auc double, "
    "difference double, standard_error double, z_score double"
)


def scored(rows: DataFrame) -> DataFrame:
    """Labelled predictions that have a score."""
    return rows.where(F.col("fraud_probability").isNotNull() & ~F.isnan("fraud_probability"))


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Joins neighbouring score ranges, ordered by variant and score, until the fraud share rises from each to the next."""
    blocks: list[tuple] = []
    for batch in batches:
        for variant, low, high, n, fraud in batch.itertuples(index=False, name=None):
            if blocks and blocks[-1][0] != variant:
                yield pd.DataFrame(blocks, columns=BLOCK_COLUMNS)
                blocks = []
            # Shares are compared as whole numbers, so equal ones are found equal.
            while blocks and blocks[-1][4] * n >= fraud * blocks[-1][3]:
                _, low, _, n_before, fraud_before = blocks.pop()
                n, fraud = n + n_before, fraud + fraud_before
            blocks.append((variant, low, high, n, fraud))
    if blocks:
        yield pd.DataFrame(blocks, columns=BLOCK_COLUMNS)


def calibrate(rows: DataFrame) -> DataFrame:
    """The never-falling step function from score to fraud share that fits each variant's outcomes best (least squares).

    Every range of scores is pooled on its own first.  Ranges pooled there stay together in the whole solution, so the
    second step needs the pooled ranges only.  At most about n^(2/3) different fractions can rise over n predictions,
    which bounds what one task gets for a variant.  A missing variant counts as 'unknown'.
    """
    score = F.col("fraud_probability")
    counts = scored(rows).groupBy(F.coalesce("variant", F.lit("unknown")).alias("variant"), score.alias("score_from")).agg(
        F.count("*").alias("n_predictions"), F.count_if("is_fraud").alias("n_fraud"))
    ranges = counts.select("variant", "score_from", F.col("score_from").alias("score_to"), "n_predictions", "n_fraud")
    order = ["variant", "score_from"]
    pooled = ranges.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool, BLOCK_SCHEMA)
    steps = pooled.repartition("variant").sortWithinPartitions(*order).mapInPandas(_pool, BLOCK_SCHEMA)
    return steps.withColumn("calibrated_probability", F.col("n_fraud") / F.col("n_predictions"))


def _ranking(n_fraud: int, n_honest: int, area: int, fraud_squares: int, honest_squares: int) -> tuple[float | None, float | None]:
    """ROC area, and the variance of its estimate, from sums of doubled win counts."""
    if not n_fraud or not n_honest:
        return None, None
    auc = area / (2 * n_fraud * n_honest)
    if n_fraud < 2 or n_honest < 2:
        return auc, None

    def part(n: int, squares: int, others: int) -> float:
        return (n * squares - area * area) / (n * n * (n - 1) * 4 * others * others)

    return auc, part(n_fraud, fraud_squares, n_honest) + part(n_honest, honest_squares, n_fraud)


def canary_test(rows: DataFrame) -> DataFrame:
    """One row that compares how well the stable and the canary model rank live fraud, with the error of the difference.

    The error follows from how far single frauds and single honest payments depart from their variant's mean share of
    wins.  Wins are summed as whole numbers; one row per variant reaches the driver.
    """
    known = scored(rows).where(F.col("variant").isin("stable", "canary"))
    counts = known.groupBy("variant", "fraud_probability").agg(
        F.count_if("is_fraud").alias("fraud"), F.count_if(~F.col("is_fraud")).alias("honest"))
    totals = {r["variant"]: r for r in counts.groupBy("variant").agg(F.sum("fraud").alias("fraud"), F.sum("honest").alias("honest")).collect()}
    all_fraud = F.lit(0)
    for variant, total in totals.items():
        all_fraud = F.when(F.col("variant") == variant, F.lit(total["fraud"])).otherwise(all_fraud)
    order = ["fraud_probability"], ["variant"]
    placed = running_total(running_total(counts, *order, F.col("honest"), "honest_up_to"), *order, F.col("fraud"), "fraud_up_to")
    # A win counts 2 and a tie 1.
    fraud_wins = (2 * F.col("honest_up_to") - F.col("honest")).cast("decimal(19,0)")
    honest_losses = (2 * (all_fraud - F.col("fraud_up_to")) + F.col("fraud")).cast("decimal(19,0)")
    sums = placed.groupBy("variant").agg(
        F.sum(F.col("fraud") * fraud_wins).alias("area"),
        F.sum(fraud_wins * fraud_wins * F.col("fraud")).alias("fraud_squares"),
        F.sum(honest_losses * honest_losses * F.col("honest")).alias("honest_squares"),
    )
    wins = {r["variant"]: [int(v) for v in r[1:]] for r in sums.collect()}
    row, areas, variances = [], [], []
    for variant in ("stable", "canary"):
        fraud, honest = (totals[variant]["fraud"], totals[variant]["honest"]) if variant in totals else (0, 0)
        auc, variance = _ranking(fraud, honest, *wins.get(variant, (0, 0, 0)))
        row += [fraud + honest, fraud, auc]
        areas.append(auc)
        variances.append(variance)
    difference = None if None in areas else areas[1] - areas[0]
    error = None if None in variances else math.sqrt(sum(variances))
    row += [difference, error, difference / error if error else None]
    return rows.sparkSession.createDataFrame([tuple(row)], CANARY_TEST_SCHEMA)
