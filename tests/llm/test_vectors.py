import numpy as np

from scorewatch.llm import vectors


def test_tiny_huge_and_other_widths_link_like_others(spark):
    # Made-up vectors: 60 that all link, tiny and huge ones parallel to them, and two pairs of other widths.
    r = np.random.default_rng(6)
    base = r.normal(size=8)
    near = [(base + 0.05 * r.normal(size=8)).tolist() for _ in range(60)]
    rows = [*near, (base * 1e-200).tolist(), (base * 1e200).tolist(), (base * 1e-310).tolist(), [1.0, 2.0], [2.0, 4.0], [3.0], [1e300], [0.0] * 8, None, []]
    found = {x["vec_id"]: tuple(x)[1:] for x in vectors.near_vectors(spark.createDataFrame([*enumerate(rows)], "vec_id long, embedding array<double>")).collect()}
    assert all(found[i] == (62, 0, i == 0) for i in range(63))
    assert [found[i] for i in range(63, 70)] == [(1, 63, True), (1, 63, False), (1, 65, True), (1, 65, False), (0, 67, True), (0, 68, True), (0, 69, True)]
