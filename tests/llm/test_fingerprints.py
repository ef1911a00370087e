import random

import pytest

from scorewatch.llm import fingerprints


def test_near_fingerprints_equal_all_pairs_for_several_radii(spark):
    # Made-up fingerprints: a few random ones and copies with up to five flipped bits, the sign bit included.
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(12)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for v in values for _ in range(5)] + [values[0] ^ 1 << 63]
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    df = spark.createDataFrame([(v,) for v in [*signed, *signed[:3], None]], "fingerprint long")
    for radius, blocks in ((0, 1), (1, 3), (3, 6), (4, 5)):
        want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
        assert {tuple(r) for r in fingerprints.near_fingerprints(df, radius, blocks).collect()} == want


@pytest.mark.parametrize(("radius", "blocks"), [(3, 3), (3, 2), (-1, 4), (3, 65)])
def test_blocks_that_cannot_find_the_radius_are_refused(spark, radius, blocks):
    with pytest.raises(ValueError):
        fingerprints.near_fingerprints(spark.createDataFrame([(1,)], "fingerprint long"), radius, blocks)
