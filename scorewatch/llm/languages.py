"""Language identification by prediction by partial matching (PPM).

For each language, counts of which byte follows which context, up to `ORDER` bytes long and within words, give the exact
number of bits that an arithmetic coder would need for a text.  A byte that its context has not been followed by costs an
escape, and is then coded in the next shorter context.  The counts are frozen after training.  A text's language is the
one that codes it in the fewest bits.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.llm.workers import held

ORDER = 4
UNKNOWN = "und"
#: Words whose costs a worker keeps.
KEPT_WORDS = 200_000
#: Texts scored at once.
TEXTS = 256

#: A-Z in lower case; ASCII characters that are not letters end a word.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


class LanguageModel:
    """Frozen counts of byte sequences by language, and the code lengths that they give."""

    def __init__(self, words: list[tuple[str, str, int]]):
        """`words`: language, word, count."""
        self.languages = sorted({language for language, _, _ in words})
        place = {language: i for i, language in enumerate(self.languages)}
        counts: dict[bytes, list[int]] = defaultdict(lambda: [0] * len(place))
        for language, word, n in words:
            i, coded = place[language], b" " + word.encode().translate(_FOLD) + b" "
            for end in range(2, len(coded) + 1):
                for start in range(max(end - ORDER - 1, 0), end):
                    counts[coded[start:end]][i] += n
        # Sorted arrays for scoring.  A sequence is one number, its last byte lowest; no byte is 0.
        grams = np.array([int.from_bytes(g) for g in counts], np.uint64)
        order = np.argsort(grams)
        self.grams, self.seen = grams[order], np.array(list(counts.values()), np.int64).reshape(len(counts), len(self.languages))[order]
        self.contexts, place = np.unique(self.grams >> np.uint64(8), return_inverse=True)
        self.totals, self.kinds = (np.zeros((len(self.contexts), len(self.languages)), np.int64) for _ in range(2))
        np.add.at(self.totals, place, self.seen)
        np.add.at(self.kinds, place, self.seen > 0)
        self.name = uuid.uuid4().hex
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.bits = np.zeros((0, len(self.languages)))

    def fresh(self) -> LanguageModel:
        """The same model, which knows no words yet and shares none that it learns."""
        model = copy(self)
        model._forget()
        return model

    def _steps(self, grams: np.ndarray) -> np.ndarray:
        """Bits for the last byte of each sequence after the bytes before it, by language."""
        bits = np.zeros((len(grams), len(self.languages)))
        left = np.ones_like(bits, bool)
        for length in range(ORDER + 1, 0, -1):
            part = grams & np.uint64((1 << 8 * length) - 1)
            at, context = (np.minimum(np.searchsorted(known, x), len(known) - 1) for known, x in ((self.grams, part), (self.contexts, part >> np.uint64(8))))
            count = np.where((self.grams[at] == part)[:, None], self.seen[at], 0)
            known = (self.contexts[context] == part >> np.uint64(8)) & (part >> np.uint64(8 * length - 8) > 0)
            total, kinds = self.totals[context], self.kinds[context]
            coded = left & known[:, None] & (total > 0)
            bits -= np.where(coded, np.log2(np.where(count > 0, count, np.maximum(kinds, 1)) / np.maximum(total + kinds, 1)), 0)
            left &= ~(coded & (count > 0))
        return bits + 8 * left

    def _learn_words(self, words: list[bytes]) -> None:
        """Adds the costs of new words, each coded between two spaces."""
        data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        spaces = np.flatnonzero(data == 32)
        offset = np.arange(1, len(data)) - np.repeat(spaces[:-1], np.diff(spaces))
        grams = data[1:].copy()
        for back in range(1, ORDER + 1):
            before = np.concatenate([np.zeros(back - 1, np.uint64), data[: len(data) - back]])
            grams |= np.where(offset >= back, before, np.uint64(0)) << np.uint64(8 * back)
        distinct, place = np.unique(grams, return_inverse=True)
        costs = np.add.reduceat(self._steps(distinct)[place], spaces[:-1], axis=0)
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.bits = np.concatenate([self.bits, costs])

    def identify(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """Language, its probability when all are equally likely before, and bits per byte, for each text."""
        split = [(t or "").encode("utf-8", "replace").translate(_FOLD).split() for t in texts]
        if len(self.rows) > KEPT_WORDS:
            self._forget()
        new = list(set().union(*split) - self.rows.keys())
        if new and self.languages:
            self._learn_words(new)
        found = []
        for text, words in zip(texts, split):
            if not words or not self.languages or not any(c.isalpha() for c in text):
                found.append((UNKNOWN, 0.0, 0.0))
                continue
            bits = self.bits[[self.rows[w] for w in words]].sum(0)
            best = int(bits.argmin())
            odds = sum(2.0 ** max(bits[best] - b, -1000.0) for b in bits)
            found.append((self.languages[best], 1 / odds, float(bits[best]) / (sum(map(len, words)) + len(words))))
        return found


def _prepared(model: LanguageModel) -> LanguageModel:
    """A copy of `model` that a worker's tasks share, with the words it knows."""
    return held(("language", model.name), model.fresh)


def train(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", texts_per_language: int = 200, longest: int = 20_000) -> LanguageModel:
    """Counts from at most `texts_per_language` distinct texts for each language, chosen by a hash.

    Each gives up to `longest` characters from its first letter on, so every language that has a text with letters is
    learned.  Rows without a language or letters are ignored.  Without any row every text is of unknown language.
    """
    part = F.substring(F.regexp_replace(text_col, r"^\P{L}+", ""), 1, longest)
    rows = labelled.select(F.col(lang_col).alias("lang"), part.alias("text")).where("lang is not null and text != ''")
    rows = rows.withColumn("mark", F.xxhash64("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("mark"))
    marks = rows.select("lang", "mark").distinct().withColumn("rank", rank).where(F.col("rank") <= texts_per_language)
    # Only the marks of all texts are shuffled; copies of a chosen text count once.
    chosen = rows.join(F.broadcast(marks), ["lang", "mark"], "left_semi").select("lang", "text").distinct()
    words = chosen.select("lang", F.explode(F.split("text", r"[\s\p{Punct}0-9]+")).alias("word")).where("word != ''")
    return LanguageModel([tuple(r) for r in words.groupBy("lang", "word").count().collect()])


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of lang_pred, score (0 to 1) and bits_per_byte.  Null texts and texts without letters are `und`, with 0."""

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = _prepared(shared.value)
        for part in parts:
            found = [x for i in range(0, len(part), TEXTS) for x in own.identify(part.iloc[i : i + TEXTS].tolist())]
            yield pd.DataFrame(found, columns=["lang_pred", "score", "bits_per_byte"])

    return run(text)
