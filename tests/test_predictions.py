import datetime as dt

from scorewatch.operators import predictions
from scorewatch.sources import tables


def test_rows_logged_days_late_are_recent(spark):
    # Made-up predictions: one logged three days after it was scored, one scored too early.
    as_of = dt.datetime(2026, 11, 10, 12, tzinfo=dt.timezone.utc)
    rows = [("late", as_of - dt.timedelta(hours=1), dt.date(2026, 11, 13)), ("old", as_of - dt.timedelta(hours=7), dt.date(2026, 11, 10))]
    log = spark.createDataFrame(rows, "prediction_id string, ts timestamp, log_date date")
    assert [r["prediction_id"] for r in predictions.recent(log, as_of, 6).collect()] == ["late"]


def test_unfinished_snapshots_are_not_read(spark, tmp_path):
    table = str(tmp_path / "features")
    tables.write_features(spark.range(3), table)
    (tmp_path / "features" / "snapshot=99991231T000000000000Z-unfinished").mkdir()
    assert tables.read_features(spark, table).count() == 3
