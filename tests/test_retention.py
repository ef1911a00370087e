import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorewatch.plans import retention
from scorewatch.sources.daily import DailyDataset

AS_OF = dt.datetime(2026, 12, 20, 12, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _logs(spark, path):
    """Made-up logs: one row every six hours from 30 days before AS_OF to a day after it; each third prediction is repeated."""
    times = [AS_OF + k * 6 * HOUR for k in range(-120, 5)]
    predictions = [(f"p{i}", int((t + dt.timedelta(days=10)).timestamp()), t) for i, t in enumerate(times) for _ in range(1 + (i % 3 == 0))]
    found = []
    for name, rows, schema in (
        ("predictions", predictions, "prediction_id string, expires_at long, ts timestamp"),
        ("metrics", [(t, float(i)) for i, t in enumerate(times)], "ts timestamp, value double"),
        ("logs", [(t, f"line {i}") for i, t in enumerate(times)], "ts timestamp, line string"),
    ):
        found.append(DailyDataset(spark, f"{path}/{name}"))
        found[-1].append(spark.createDataFrame(rows, schema), F.to_date("ts"))
    return found, times


def _rows(dataset):
    return sorted(map(tuple, dataset.read().collect()))


def _folders(dataset):
    return {day: folder for day, folder in dataset._state()[1]}


def test_sweep_keeps_exactly_the_rows_in_time(spark, tmp_out):
    logs, times = _logs(spark, tmp_out)
    before, folders = [_rows(d) for d in logs], _folders(logs[1])
    report = {(r["dataset"], r["day"]): (r["rows_before"], r["rows_kept"]) for r in retention.retention_sweep(spark, *logs, as_of=AS_OF).collect()}
    limits = {"predictions": 10, "metrics": 15, "logs": 14}
    for name, days in limits.items():
        kept = [t for t in times if t >= AS_OF - dt.timedelta(days=days)]
        for day in {t.date() for t in times}:
            assert report[name, day] == (sum(t.date() == day for t in times), sum(t.date() == day for t in kept))
    since = [(AS_OF - dt.timedelta(days=d)).replace(tzinfo=None) for d in limits.values()]
    assert [_rows(d) for d in logs] == [[r for r in rows if r[at] >= limit] for rows, at, limit in zip(before, (2, 0, 0), since)]
    # Only the one day that lost a part of its rows was written again.
    changed = {day for day, folder in _folders(logs[1]).items() if folders[day] != folder}
    assert changed == {(AS_OF - dt.timedelta(days=15)).date()}
    assert len(logs[1].unused()) == len(folders) - len(_folders(logs[1])) + 1


def test_a_second_sweep_changes_nothing(spark, tmp_out):
    logs, _ = _logs(spark, tmp_out)
    retention.retention_sweep(spark, *logs, as_of=AS_OF)
    state = [_folders(d) for d in logs]
    again = retention.retention_sweep(spark, *logs, as_of=AS_OF).collect()
    assert all(r["rows_before"] == r["rows_kept"] for r in again) and [_folders(d) for d in logs] == state


@pytest.mark.parametrize("step", ["_write", "_commit"])
def test_a_stop_loses_no_row(spark, tmp_out, monkeypatch, step):
    logs, _ = _logs(spark, tmp_out)
    before = [_rows(d) for d in logs]
    with monkeypatch.context() as stopped:
        def stop(*_):
            raise KeyboardInterrupt

        stopped.setattr(DailyDataset, step, stop)
        with pytest.raises(KeyboardInterrupt):
            retention.retention_sweep(spark, *logs, as_of=AS_OF)
    assert [_rows(d) for d in logs] == before
    retention.retention_sweep(spark, *logs, as_of=AS_OF)
    assert all(len(_rows(d)) < len(rows) for d, rows in zip(logs, before))


def test_an_unfinished_snapshot_is_ignored(spark, tmp_out):
    (_, metrics, _), _ = _logs(spark, tmp_out)
    before = _rows(metrics)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{metrics.path}/journal/0000000002")
    assert _rows(metrics) == before
    metrics.replace(sorted(_folders(metrics)), None)
    assert _rows(metrics) == [] and metrics.read().columns == ["ts", "value", "day"]
