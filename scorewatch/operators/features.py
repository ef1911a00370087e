"""Feature engineering and the reports over raw and engineered transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions import features as fx
from scorewatch.schemas import MERCHANT_DECODE_ORDER, MERCHANTS


def engineer_features(txns: DataFrame, merchants: list[str] | None = None) -> DataFrame:
    """Turn raw transactions into the 16 model inputs (and the label when present).

    One output row per input row.  The one-hot columns come from a fixed
    vocabulary (`merchants`, the six known categories by default), so the
    output schema never depends on the categories present in the data.
    """
    vocab = merchants if merchants is not None else MERCHANTS
    hour = F.col("hour_of_day")
    count = F.col("txn_count_last_hour")
    distance = fx.nan_to_null(F.col("distance_from_home_km"))
    age = F.col("card_age_days")
    cols = [
        F.col("transaction_id"),
        fx.log_amount(F.col("amount")).alias("amount_log"),
        fx.hour_sin(hour).alias("hour_sin"),
        fx.hour_cos(hour).alias("hour_cos"),
        fx.night_flag(hour).alias("is_night"),
        count.cast("int").alias("txn_count_last_hour"),
        fx.high_velocity_flag(count).alias("high_velocity"),
        distance.alias("distance_from_home_km"),
        fx.far_from_home_flag(distance).alias("far_from_home"),
        age.cast("int").alias("card_age_days"),
        fx.new_card_flag(age).alias("new_card"),
    ]
    cols += [fx.one_hot(F.col("merchant_category"), m).alias(f"merchant_{m}") for m in vocab]
    if "is_fraud" in txns.columns:
        cols.append(F.col("is_fraud").cast("int").alias("is_fraud"))
    return txns.select(*cols)


def decode_merchant(features: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Add `merchant_category` decoded from the one-hot flags: first set flag wins, else 'unknown'."""
    order = order or MERCHANT_DECODE_ORDER
    flags = [(m, F.col(f"merchant_{m}")) for m in order]
    return features.withColumn("merchant_category", fx.decode_one_hot(flags))


def fraud_rate_by_merchant(features: DataFrame) -> DataFrame:
    """Fraud rate per merchant category, highest rate first.

    `fraud_count` sums the label (nulls add nothing and it is null when no
    row of the category has a label); the rate is a percentage rounded to
    two places, halves away from zero.  Partial aggregation runs before the
    shuffle, so a dominant category costs no more than any other.
    """
    agg = (
        decode_merchant(features)
        .groupBy("merchant_category")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.sum(F.col("is_fraud").cast("long")).alias("fraud_count"),
        )
    )
    rate = F.round(
        (F.col("fraud_count").cast("decimal(38,0)") * F.lit(100)).cast("decimal(38,18)")
        / F.col("total_transactions").cast("decimal(38,0)"),
        2,
    ).cast("double")
    return agg.select(
        "merchant_category",
        F.col("total_transactions").cast("long"),
        F.col("fraud_count").cast("long"),
        rate.alias("fraud_rate_pct"),
    ).orderBy(F.col("fraud_rate_pct").desc_nulls_last())


def label_summary(txns: DataFrame) -> DataFrame:
    """Row count, labelled rows, fraud count and fraud share of a transaction table."""
    label = F.col("is_fraud")
    return txns.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(label).alias("labelled_rows"),
        F.count_if(label == 1).alias("fraud_count"),
    ).select(
        "row_count",
        "labelled_rows",
        "fraud_count",
        F.try_divide(F.col("fraud_count").cast("double"), F.col("labelled_rows")).alias("fraud_rate"),
    )


def merchant_vocabulary(txns: DataFrame, known: list[str] | None = None) -> DataFrame:
    """Distinct merchant categories with row counts, the one-hot column each would get, and whether it is known."""
    known = known or MERCHANTS
    cat = F.col("merchant_category")
    return (
        txns.where(cat.isNotNull())
        .groupBy(cat.alias("category"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "category",
            F.concat(F.lit("merchant_"), F.col("category")).alias("column_name"),
            F.col("n_rows").cast("long"),
            F.col("category").isin(known).alias("known"),
        )
        .orderBy("category")
    )
