import datetime as dt

from scorewatch.operators import archive
from scorewatch.schemas import METRIC_SAMPLES

START = dt.datetime(2026, 11, 1, 10)


def _samples(spark, points):
    # Made-up samples of one counter, as (minute, value).
    rows = [("jobs_total", START + dt.timedelta(minutes=m), float(v), "api", *[None] * 7) for m, v in points]
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_archive_takes_late_samples_and_outlives_expired_ones(spark, tmp_out):
    path = tmp_out + "/hours"
    first = [(10, 5), (50, 9), (50, 8), (55, "nan"), (70, 2), (130, 6)]

    def run(points):
        archive.append_hours(archive.hourly(_samples(spark, points)), path)
        rows = archive.read_hours(spark, path).orderBy("hour_start").collect()
        return [(r["n_samples"], r["last_value"], r["increase"]) for r in rows], spark.read.parquet(path).count()

    assert run(first) == ([(2, 9, 4), (1, 2, 2), (1, 6, 4)], 3)
    assert run(first) == ([(2, 9, 4), (1, 2, 2), (1, 6, 4)], 3)
    # A late sample corrects its hour; then the first hour's early samples expire.
    assert run([*first, (80, 3)]) == ([(2, 9, 4), (2, 3, 3), (1, 6, 4)], 4)
    assert run([(50, 9), (70, 2), (80, 3), (130, 6)]) == ([(2, 9, 4), (2, 3, 3), (1, 6, 4)], 4)
