import random

import pytest

WORDS = "river stone light garden winter music paper silver window letter bridge forest".split()


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: equal ones, null, empty, white space, special strings, a very long one and odd characters."""
    r = random.Random(3)
    base = " ".join(r.choice(WORDS) for _ in range(60))
    return [
        base, base, base + " end", None, "", None, " ", "  two  spaces \n\n and lines\n", "\tx\t\n\ny\n \nz ", "<|endoftext|> <s> </s> [INST] <0x41>",
        "naïve café 東京タワー 🙂🙂 ﬁn Å", "a▁b is no space", "x\x1cy z　w\x85v", "null\0byte", "don't we'll I'M", "1234567 12,5%", "\n", "é é",
        " ".join(r.choice(WORDS) for _ in range(20_000)), "word", "WORD",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with ids, a repeated row, a null id and columns whose names the operators also use."""
    rows = [(10 * i, t, "x", 1) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None)], "doc_id long, text string, digest string, n long")
