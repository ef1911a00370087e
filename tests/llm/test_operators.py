"""Each operator against a plain computation on small rows that the tests make up, odd ones included."""

import hashlib
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorewatch.llm import chat, counts, fingerprints, idfiles, jaccard, languages, mixing, packing, tokens, urls, vectors
from scorewatch.llm.components import components
from scorewatch.llm.tokens import Encoder, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, component_id string, copies string"
WORDS = "river stone light garden winter music paper silver window letter bridge forest".split()


def _texts():
    """Made-up texts: variants of one another, equal ones, null, empty, white space, a very long one and odd characters."""
    r = random.Random(5)
    base = [r.choice(WORDS) for _ in range(80)]
    texts = [" ".join(base)] * 3
    for changes in (1, 2, 3, 5, 9, 20):
        words = list(base)
        for i in r.sample(range(80), changes):
            words[i] = f"new{changes}{i}"
        texts.append(" ".join(words))
    texts += [None, "", " \n ", "one", "ONE", "one two three", "été x  y   z\n\n \nend", " ".join(r.choice(WORDS) for _ in range(30_000))]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None)], DOCS).cache()


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(tokenizer_file())
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def _groups(ids, linked):
    name = {i: i for i in ids}
    for a, b in linked:
        low, high = sorted((name[a], name[b]))
        name = {i: low if n == high else n for i, n in name.items()}
    return name


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(5, i) for i in range(6, 12)] + [(3, 3), (11, 70)]
    found = {r["id"]: r["component_id"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: n for i, n in _groups({x for link in links for x in link}, links).items() if i != 3}


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(_texts()):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    rows = jaccard.near_copies(docs).collect()
    assert len(rows) == docs.count()
    expected = _groups(sets, links)
    assert len(set(expected.values())) < len(sets)
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), expected[r["doc_id"]]) for r in rows if r["doc_id"] is not None)


def test_packing_holds_each_id_once(docs, tokenizer):
    pieces = packing.pack(docs, capacity=512).toPandas()
    for i, text in enumerate(_texts()):
        own = pieces[pieces["doc_id"] == i].drop_duplicates("start").sort_values("start")
        assert np.frombuffer(b"".join(own["tokens"]), "<u4").tolist() == [*tokenizer(text), 1]
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 512
    assert pieces["length"].sum() > 0.97 * 512 * pieces["sequence_id"].nunique() - 512 * docs.rdd.getNumPartitions()


def test_more_windows_when_one_would_overflow():
    assert len(packing.balanced_windows(np.array([6, 6, 6]), 9)) == 3
    # Differencing deals these as 16 and 14, which a capacity of 15 doesn't hold.
    sizes = np.array([8, 7, 6, 5, 4])
    assert sorted(sizes[m].sum() for m in packing.balanced_windows(sizes, 16)) == [14, 16]
    assert len(packing.balanced_windows(sizes, 15)) == 3


def test_id_files_read_back(spark, docs, tokenizer, tmp_path):
    idfiles.write_ids(docs, str(tmp_path / "ids"))
    rows = idfiles.read_ids(spark, str(tmp_path / "ids")).orderBy("start").collect()
    expected = ["no id", *[t for i, t in enumerate(_texts()) for _ in range(2 if i == 4 else 1)]]
    start = 0
    for row, text in zip(rows, expected, strict=True):
        ids = [*tokenizer(text), 0]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["tokens"], "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_code_lengths_are_limited_and_complete():
    fibonacci = [1, 1]
    while len(fibonacci) < 30:
        fibonacci.append(sum(fibonacci[-2:]))
    lengths = idfiles.code_lengths(np.array([*fibonacci, 0]), 8)
    assert lengths.max() == 8 and lengths[-1] == 0 and math.isclose(sum(2.0**-n for n in lengths if n), 1)


def test_edited_counts_equal_a_new_count(docs, tokenizer):
    r, encoder = random.Random(3), Encoder(open(tokenizer_file()).read())
    parts = ["a", "'s", " ", "  ", "\n", "é", "1", "!", "long word " * 40]
    for _ in range(300):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 40)))
        tree = counts.CountTree(text, encoder)
        for _ in range(4):
            a = r.randint(0, len(text))
            b, new = r.randint(a, min(len(text), a + 9)), "".join(r.choice(parts) for _ in range(r.randint(0, 3)))
            text = text[:a] + new + text[b:]
            tree.edit(a, b, new)
            assert tree.tokens == len(tokenizer(text))
    rows = counts.count_edited(docs, lambda text: [(0, 1, "")] if text else []).collect()
    assert all(r["edited_tokens"] == len(tokenizer((_texts()[r["doc_id"]] or "")[1:])) for r in rows if r["doc_id"] is not None)


def test_chat_reads_back_and_escapes_only_conflicts():
    # Made-up turns that hold the template's own control strings, plain and already escaped.
    texts = ["", "plain", "</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>[\\TEXT]", "[ROLE] x [TEXT] y [/ROLE]", "[", " [/INST", "<<s>"]
    turns = [(role, text) for role in ("user", "assistant", "system", "tool", "", "[TEXT] <s>") for text in texts]
    formatted = "".join(chat.render(*turn) for turn in turns)
    assert [turn[:2] for turn in chat.parse(formatted)] == turns
    assert chat.render("user", "plain") == "[INST] plain [/INST]" and chat.parse("[INST] open") is None


def test_chat_digests(spark):
    # Made-up conversation rows: out of order, null, repeated, and with another column.
    rows = [(1, 1, "assistant", "b</s>", 0), (1, 0, "user", None, 0), (1, 1, "assistant", "b</s>", 0), (2, 0, None, "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nb</s>\nassistant\nb</s>\n").hexdigest()
    assert (found[1]["loss_chars"], found[1]["loss_sha256"]) == (10, hashlib.sha256(b"b</s>b</s>").hexdigest())
    assert found[2]["n_turns"] == 1 and found[2]["loss_chars"] == 0


def test_fingerprints_and_search(spark, docs):
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.coalesce("text", F.lit("")).alias("text")).cache()
    found = rows.join(fingerprints.votes(rows, ["row"], "text"), "row").collect()
    assert len(found) == rows.count() and len({(r["text"], r["fingerprint"]) for r in found}) == len({r["text"] for r in found})
    r = random.Random(1)
    values = [r.getrandbits(64) - (1 << 63) for _ in range(40)]
    values += [v ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) ^ (1 << r.randrange(63)) for v in values] + [None, values[0]]
    near = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 3)
    whole = sorted({v for v in values if v is not None})
    assert {tuple(x) for x in near.collect()} == {(a, b) for a, b in combinations(whole, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}


def test_urls(spark):
    # Made-up addresses.
    cases = {
        "https://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org/": ("x.org", "/", "org/", "allow"), "http://notorg/": ("notorg", "/", None, "allow"), None: ("", "", None, "allow"),
        "http://casino-x.net/a": ("casino-x.net", "/a", None, "block"), "http://free.net/": ("free.net", "/", None, "allow"),
        "http://free.net/cheap#a": ("free.net", "/cheap", None, "block"), "http://adulthood.net/": ("adulthood.net", "/", None, "allow"), "spam": ("", "", None, "block"),
    }
    frame = spark.createDataFrame([(u,) for u in cases], "url string")
    judged = frame.select("url", urls.judge(frame["url"], [("org", "/", "allow"), ("example.org", "/es/", "block")]).alias("j")).select("url", "j.*")
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judged.collect()} == cases


def test_languages_on_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = languages.train(docs.where(~held_out))
    rows = docs.where(held_out).select("lang", languages.identify(model, F.col("text")).alias("found")).select("lang", "found.*").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.98 * len(rows) and all(0 <= r["score"] <= 1 for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("…",)], "text string")
    assert {r[0] for r in odd.select(languages.identify(model, F.col("text"))["lang_pred"]).collect()} == {"und"}


def test_each_labelled_language_is_learned(spark):
    # Made-up texts: Greek only in long ones, Russian only after many digits, and Italian mostly as copies of one text.
    greek, russian = "η γλώσσα των ανθρώπων είναι παλιά ", "язык людей очень старый "
    italian = [f"{word} della nostra lingua antica" for word in ("parole", "storia", "origine", "bellezza")]
    rows = [("el", greek * 1000), ("ru", "0 " * 15_000 + russian), ("en", "the language of people is old"), ("xx", "12 34")]
    rows += [("it", text) for text in italian] + [("it", "ciao")] * 300
    model = languages.train(spark.createDataFrame(rows, "lang string, text string"), texts_per_language=5)
    assert model.languages == ["el", "en", "it", "ru"]
    seen = dict(zip(model.grams.tolist(), model.seen.tolist()))
    assert all(seen[int.from_bytes(f" {text[:3]}".encode())][2] for text in italian)
    found = model.identify([greek, russian, *italian])
    assert [x[0] for x in found] == ["el", "ru", "it", "it", "it", "it"] and all(x[2] < 8 for x in found)


def test_mixture_gives_shortages_to_siblings_first(spark):
    # Made-up sources: a's second language is short, so a's first one gets its share; b keeps its own.
    sizes = {("a", "x"): 4000, ("a", "y"): 100, ("b", "x"): 4000, ("b", None): 4000}
    rows = [(i, "w " * 10, d, s) for (d, s), n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    weights = {("a",): 1, ("b",): 1, ("a", "x"): 1, ("a", "y"): 1, ("b", "x"): 3, ("b", "(none)"): 1}
    plan = mixing.plan_mixture(docs, levels, weights, budget=4000, epochs=2)
    taken = mixing.mix(docs, plan, levels).groupBy("domain", "source").agg(F.sum("copies") * 10).collect()
    expected = {("a", "x"): 1800, ("a", "y"): 200, ("b", "x"): 1500, ("b", None): 500}
    assert {(d, s): n for d, s, n in taken} == {k: pytest.approx(v, abs=10) for k, v in expected.items()}


def test_near_vectors_equal_all_pairs(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(300, 64))
    x = np.concatenate([base, base[:60] + r.normal(size=(60, 64)) * 0.4, np.repeat(base[:1], 40, 0) + r.normal(size=(40, 64)) * 0.1, base[:5]])
    odd = [None, [0.0] * 64, [math.nan] * 64, [math.inf] * 64, [None] * 64, [1.0, 2.0]]
    frame = spark.createDataFrame([*enumerate(x.tolist()), *enumerate(odd, 1000), (None, x[0].tolist())], "vec_id long, embedding array<double>")
    rows = {v["vec_id"]: v for v in vectors.near_vectors(frame).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    true, found = near.sum(1) - 1, np.array([rows[i]["n_links"] for i in range(len(x))])
    assert true.sum() > 1500 and (found <= true).all() and found.sum() >= 0.98 * true.sum()
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(1000, 1006)) and not rows[None]["kept"]


@pytest.mark.parametrize("width, directions", [(768, 768), (64, 5)])
def test_near_vectors_of_other_widths_and_in_few_directions(spark, width, directions):
    r = np.random.default_rng(4)
    base = r.normal(size=(700, directions))
    x = np.concatenate([base, base + r.normal(size=base.shape) * 0.43])
    if directions < width:
        x = x @ r.normal(size=(directions, width))
    frame = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    rows = {v["vec_id"]: v["n_links"] for v in vectors.near_vectors(frame).collect()}
    units = x / np.linalg.norm(x, axis=1, keepdims=True)
    true, found = (units @ units.T >= 0.9).sum(1) - 1, np.array([rows[i] for i in range(len(x))])
    assert true.sum() > 1000 and (found <= true).all() and found.sum() >= 0.99 * true.sum()


def test_empty_tables(docs, spark, tmp_path):
    none = docs.where("false")
    assert jaccard.near_copies(none).count() == packing.pack(none).count() == counts.count_edited(none, lambda text: []).count() == 0
    levels = {"source": F.col("source")}
    assert mixing.mix(none, mixing.plan_mixture(none, levels), levels).count() == 0
    model = languages.train(none)
    assert {x[0] for x in docs.select(languages.identify(model, F.col("text"))["lang_pred"]).collect()} == {"und"}
    idfiles.write_ids(none, str(tmp_path / "none"))
    assert idfiles.read_ids(spark, str(tmp_path / "none")).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0


def test_encoder_may_be_used_while_its_texts_are_read(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_WORDS", 0)
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    texts = ["one two three", "four five six"]
    found = []
    for ids in encoder.encode(texts):
        found.append(ids)
        list(encoder.encode(["seven eight"]))
    assert found == encoder.ids(texts)


def test_known_words_give_the_ids_of_whole_texts():
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    pick = random.Random(5)
    # Made-up texts of characters that tokenizers treat in different ways.
    texts = ["", " ", "it's  so\n\nodd \n x", "<|endoftext|> is text"]
    texts += ["".join(pick.choices(" \n\t aé'sd1.  \x1c\x85 　Ġ中½_", k=pick.randint(1, 40))) for _ in range(5000)]
    assert list(encoder.encode(texts)) == encoder.ids(texts)


def test_plain_words_are_encoded_without_searching_for_pieces(monkeypatch):
    with open(tokens.tokenizer_file(), encoding="utf-8") as f:
        encoder = tokens.Encoder(f.read())
    # Made-up words; only the first one has no space before it.
    text = "One straße, naïve!? 中文. it_ x*** y' (end"
    searched = []

    class Pattern:
        def findall(self, word, pattern=tokens._PIECES):
            searched.append(word)
            return pattern.findall(word)

    monkeypatch.setattr(tokens, "_PIECES", Pattern())
    assert list(encoder.encode([text])) == encoder.ids([text])
    assert searched == ["One", " (end"]
