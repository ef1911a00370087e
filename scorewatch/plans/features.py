"""Jobs over raw transactions and the feature store."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scorewatch.operators import features as feat
from scorewatch.operators import feature_store
from scorewatch.schemas import CARD_TXNS
from scorewatch.session import scratch_dir, use_utc
from scorewatch.sources import tables


def card_features(spark: SparkSession, root: str) -> DataFrame:
    """The engineered feature rows of every card transaction under `root` (lazy)."""
    use_utc(spark)
    return feat.engineer_features(tables.read_table(spark, root, "card_txns"))


def feature_job(spark: SparkSession, root: str, out: str | None = None, view: str = "features") -> DataFrame:
    """Read raw transactions with the declared schema, write the features table, register it for SQL.

    The output folder is replaced on every run; the returned frame reads the
    written table back (every part file), as downstream jobs do.
    """
    use_utc(spark)
    out = out or scratch_dir(spark, "features")
    tables.write_features(card_features(spark, root), out)
    written = tables.read_features(spark, out)
    return tables.register_table(spark, written, view)


def fraud_rate_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per merchant category over the engineered features, highest first."""
    return feat.fraud_rate_by_merchant(card_features(spark, root))


def label_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and fraud share of the raw transactions."""
    use_utc(spark)
    return feat.label_summary(tables.read_table(spark, root, "card_txns"))


def merchant_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Merchant categories present in the raw transactions, with counts."""
    use_utc(spark)
    return feat.merchant_vocabulary(tables.read_table(spark, root, "card_txns"))


def transactions_csv_roundtrip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write raw transactions as headed CSV and read the whole folder back with the declared schema."""
    use_utc(spark)
    out = out or scratch_dir(spark, "transactions-csv")
    tables.write_csv_table(tables.read_table(spark, root, "card_txns"), out)
    return tables.read_csv_table(spark, out, CARD_TXNS)


def latest_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the feature records to an offline history and publish the newest record per transaction."""
    use_utc(spark)
    store = store or scratch_dir(spark, "feature-store")
    records = tables.read_table(spark, root, "feature_records")
    history = os.path.join(store, "history")
    latest = os.path.join(store, "latest")
    feature_store.append_history(records, history)
    return spark.read.parquet(feature_store.publish_latest(spark, history, latest))


# Equivalent SQL (DuckDB dialect, tables as views by name) stating what the reports return.
FRAUD_RATE_BY_MERCHANT_SQL = """
SELECT CASE WHEN merchant_category IN ('grocery', 'electronics', 'travel', 'gas', 'restaurant', 'online')
            THEN merchant_category ELSE 'unknown' END AS merchant_category,
       CAST(COUNT(*) AS BIGINT) AS total_transactions,
       CAST(SUM(is_fraud) AS BIGINT) AS fraud_count,
       CAST(ROUND(100.0 * SUM(is_fraud) / COUNT(*), 2) AS DOUBLE) AS fraud_rate_pct
FROM card_txns
GROUP BY 1
ORDER BY fraud_rate_pct DESC
"""

LABEL_SUMMARY_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(is_fraud) AS BIGINT) AS labelled_rows,
       CAST(COUNT(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_count,
       CASE WHEN COUNT(is_fraud) = 0 THEN NULL
            ELSE CAST(COUNT(*) FILTER (WHERE is_fraud = 1) AS DOUBLE) / COUNT(is_fraud) END AS fraud_rate
FROM card_txns
"""

MERCHANT_VOCABULARY_SQL = """
SELECT merchant_category AS category,
       'merchant_' || merchant_category AS column_name,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       merchant_category IN ('grocery', 'electronics', 'travel', 'gas', 'restaurant', 'online') AS known
FROM card_txns
WHERE merchant_category IS NOT NULL
GROUP BY 1
ORDER BY 1
"""
