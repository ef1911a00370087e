"""Token counts of documents that are edited, encoding again only what an edit touches.

A document is kept as a segment tree.  Its leaves are runs of words that a byte-level tokenizer never joins, with their
characters and tokens; each inner node has the sums of the two below it.  An edit rebuilds the leaves that it touches,
and the next one where the border between them no longer separates words, and then the sums above them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.llm.tokens import Encoder, encoder_for, shared_tokenizer

#: Characters of a leaf, about.
LEAF = 256

#: (start, end, replacement) in characters of the text as it was, in ascending order and apart from each other.
Edits = list[tuple[int, int, str]]


def _apart(left: str, right: str) -> bool:
    """Whether a tokenizer treats `left` and `right` alike when they stand together or alone."""
    return not left or not right or (not left[-1].isspace() and right[0] == " " and not right[1:2].isspace() and len(right) > 1)


def _leaves(text: str) -> list[str]:
    leaves, start = [], 0
    while start < len(text):
        end = text.find(" ", start + LEAF)
        while end >= 0 and not _apart(text[end - 1 : end], text[end : end + 2]):
            end = text.find(" ", end + 1)
        end = len(text) if end < 0 else end
        leaves.append(text[start:end])
        start = end
    return leaves


class CountTree:
    """The tokens of one text under edits."""

    def __init__(self, text: str, encoder: Encoder):
        self.encoder, self.leaves = encoder, _leaves(text)
        self.size = 1 << max(len(self.leaves) - 1, 0).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.encoded = 0
        self.sums[self.size : self.size + len(self.leaves)] = self._measure(self.leaves)
        for i in range(self.size - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    def _measure(self, leaves: list[str]) -> np.ndarray:
        self.encoded += sum(map(len, leaves))
        return np.array([(len(t), len(ids) // 4) for t, ids in zip(leaves, self.encoder.encode(leaves))], np.int64).reshape(-1, 2)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds character `at`, or the last one, and its first character."""
        node, first = 1, 0
        while node < self.size:
            node *= 2
            if at >= first + self.sums[node, 0] and self.sums[node + 1, 0]:
                first += int(self.sums[node, 0])
                node += 1
        return node - self.size, first

    def edit(self, start: int, end: int, new: str) -> None:
        """Replaces the characters from `start` up to `end`."""
        if not self.leaves:
            self.leaves = [""]
        low, first = self._find(start)
        high, high_first = self._find(max(end - 1, start))
        tail = self.leaves[high][end - high_first :]
        text = self.leaves[low][: start - first] + new + tail
        while low > 0 and not (self.leaves[low - 1] and _apart(self.leaves[low - 1], text)):
            low -= 1
            text = self.leaves[low] + text
        while high + 1 < len(self.leaves) and not (self.leaves[high + 1] and _apart(text, self.leaves[high + 1])):
            high += 1
            text += self.leaves[high]
        self.leaves[low : high + 1] = [text] + [""] * (high - low)
        self.sums[self.size + low : self.size + high + 1] = 0
        self.sums[self.size + low] = self._measure([text])[0]
        a, b = (self.size + low) // 2, (self.size + high) // 2
        while a:
            for i in range(a, b + 1):
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
            a, b = a // 2, b // 2


def count_edited(docs: DataFrame, find_edits: Callable[[str], Edits], tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_tokens, n_edits, edited_tokens, encoded_again) for each document.

    `find_edits` gives the edits of a text.  encoded_again counts the characters encoded for them.  Null texts count as
    empty; null and repeated ids get a row like others; other columns are ignored.
    """
    content = shared_tokenizer(docs.sparkSession, tokenizer)

    @F.pandas_udf("n_tokens long, n_edits int, edited_tokens long, encoded_again long")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_for(content.value)
        for part in parts:
            texts = [t or "" for t in part]
            rows = []
            for text, ids in zip(texts, encoder.encode(texts)):
                edits, before = find_edits(text), len(ids) // 4
                if not edits:
                    rows.append((before, 0, before, 0))
                    continue
                tree = CountTree(text, encoder)
                built = tree.encoded
                for start, end, new in reversed(edits):
                    tree.edit(start, end, new)
                rows.append((before, len(edits), tree.tokens, tree.encoded - built))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_edits", "edited_tokens", "encoded_again"])

    return docs.select(F.col(id_col), run(F.col(text_col)).alias("found")).select(id_col, "found.*")
