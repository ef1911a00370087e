import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from scorewatch.llm import alignment
from scorewatch.llm.tokens import WRITTEN, Encoder, tokenizer_file


@pytest.fixture(scope="module")
def plain():
    """Token ids and ends of a text by both libraries, without this library's shortcuts."""
    a = Tokenizer.from_file(tokenizer_file())
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    written = {chr(c): byte for byte, c in WRITTEN.items()}

    def run(text):
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled_a = [bytes(written[c] for c in a.id_to_token(i)) for i in ids_a]
        spelled_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            return [], []
        return [[(i, sum(map(len, s[:k])), sum(map(len, s[: k + 1]))) for k, i in enumerate(ids)] for ids, s in ((ids_a, spelled_a), (ids_b, spelled_b))]

    return run


def _expected(texts, plain):
    found = []
    for text in texts:
        a, b = plain((text or "")[:3000])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= cut) for side in (a, b)) for low, cut in zip([0, *cuts], cuts)]
        found.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for *_, links, _ in found for link in links)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [(a, b, g, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), d) for a, b, g, links, d in found]


@pytest.mark.parametrize("common", [1_000_000, 5])
def test_alignment_equals_all_pairs_of_tokens(spark, odd_texts, plain, common):
    texts = [t and t[:3000] for t in odd_texts] + ["no id"]
    docs = spark.createDataFrame([*enumerate(texts[:-1]), (None, texts[-1])], "doc_id long, text string")
    rows = {r["doc_id"]: tuple(r)[1:] for r in alignment.align(docs, common=common).collect()}
    expected = _expected(texts, plain)
    assert sum(e[0] == 0 for e in expected) < len(texts) / 2 and any(e[2] < min(e[:2]) for e in expected)
    assert [rows[i] for i in [*range(len(texts) - 1), None]] == expected


def test_alignment_of_no_documents(spark):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_groups_skip_single_tokens_and_walk_the_others():
    a = [*range(1, 40), 45, 50, *range(51, 60)]
    b = [*range(1, 40), 41, 42, 50, *range(51, 58), 59]
    assert list(alignment.groups(a, b)) == [(0, 39, 0, 39, True), (39, 41, 39, 42, False), (41, 48, 42, 49, True), (48, 50, 49, 50, False)]
    assert list(alignment.groups([], [])) == []


def test_known_words_give_the_ids_of_whole_texts(odd_texts, monkeypatch):
    from scorewatch.llm import tokens

    monkeypatch.setattr(tokens, "KEPT_WORDS", 3)
    monkeypatch.setattr(tokens, "PIECE", 1000)
    with open(tokenizer_file(), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    texts = [t or "" for t in odd_texts] * 2
    assert list(encoder.encode(texts)) == encoder.ids(texts)
