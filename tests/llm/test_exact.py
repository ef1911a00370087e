import hashlib

from pyspark.sql import functions as F

from scorewatch.llm import exact


def _index(spark, path, deliveries):
    index = exact.DigestIndex(spark, str(path))
    for rows in deliveries:
        index.add(rows)
    return index


def test_groups_equal_a_plain_grouping(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(exact, "LARGE_GROUPS", 10)  # some groups are large, others aren't
    rows = exact.digests(odd_docs)
    found = _index(spark, tmp_path, exact.newest_first(rows)).groups(rows).collect()
    source = [(r["doc_id"], r["text"] or "") for r in odd_docs.collect()]
    expected = []
    for doc_id, text in source:
        group = [i for i, t in source if t == text]
        keep = max((i for i in group if i is not None), default=None)
        expected.append((doc_id, hashlib.sha256(text.encode()).digest(), keep, len(group), doc_id == keep))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)
    assert {e[3] for e in expected} == {1, 3}


def test_known_texts_stay_and_repeated_deliveries_add_nothing(spark, tmp_path):
    # Made-up deliveries: "b" comes again with a larger id.
    first, second = (exact.digests(spark.createDataFrame(rows, "doc_id long, text string")) for rows in ([(1, "a"), (2, "b")], [(3, "b"), (4, "c"), (5, "c")]))
    index = _index(spark, tmp_path, [first, second])
    again = _index(spark, tmp_path, [second, first])  # opens the same folder
    assert index.buckets == again.buckets and sorted(r["keep_id"] for r in again.entries().collect()) == [1, 2, 5]
    assert {r["id"]: r["kept"] for r in again.groups(second).collect()} == {3: False, 4: False, 5: True}


def test_the_index_is_not_shuffled(spark, tmp_path):
    rows = exact.digests(spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text")))
    index = _index(spark, tmp_path, [rows])
    joined = rows.groupBy("digest").count().join(index.entries().hint("merge"), "digest", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan


def test_no_documents(spark, tmp_path):
    rows = exact.digests(spark.createDataFrame([], "doc_id long, text string"))
    assert _index(spark, tmp_path, exact.newest_first(rows)).groups(rows).collect() == []
