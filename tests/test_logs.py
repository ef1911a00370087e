import datetime as dt

from scorewatch.schemas import CONTAINER_LOGS
from scorewatch.sources import logs


def test_container_log_lines_parse_or_go_to_quarantine(spark):
    # Made-up container log lines, including broken ones.
    lines = [
        ("production", "api-1", '{"log":"GET /users 200\\n","stream":"stdout","time":"2026-11-01T00:00:01.123456Z"}'),
        ("production", "api-1", '{"log":"GET /café 500\\n","stream":"stderr","time":"2026-11-01T00:00:02Z"}'),
        ("production", "api-2", '{"log":"two lines\\n\\n","stream":"stdout","time":"2026-11-01T00:00:03.5+01:00"}'),
        ("staging", "api-3", '{"log":"no newline","stream":"stdout","time":"2026-11-01T00:00:04Z"}'),
        ("production", "api-1", '{"log":"GET /users 200\\n","stream":"std'),
        ("production", "api-1", '{"log":"x\\n","stream":"stdout","time":"yesterday"}'),
        ("production", "api-1", "[1, 2]"),
        ("production", "api-1", None),
    ]
    parsed, bad = logs.parse_container_logs(spark.createDataFrame(lines, CONTAINER_LOGS))
    good = {r["message"]: r for r in logs.select_namespace(parsed, "production").collect()}
    assert set(good) == {"GET /users 200", "GET /café 500", "two lines\n"}
    assert good["GET /café 500"]["stream"] == "stderr"
    assert good["GET /users 200"]["time"] == dt.datetime(2026, 11, 1, 0, 0, 1, 123456)
    assert good["two lines\n"]["time"] == dt.datetime(2026, 10, 31, 23, 0, 3, 500000)
    assert parsed.count() == 4 and bad.count() == 4
