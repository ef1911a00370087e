"""Token ids of whole texts, encoding each distinct word once for as long as it is kept.

A byte-level tokenizer never joins a word with the white space after it, so the ids of a text are those of its words,
each with the white space before it.  A new word is made of the pieces into which byte-level tokenizers split texts, and
many pieces are known from other words.
"""

from __future__ import annotations

import codecs
import os
import re
import string
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from scorewatch.llm.workers import held

#: Words and pieces kept between batches, and characters encoded at once; all bound a worker's memory.
KEPT_WORDS, KEPT_PIECES = 220_000, 120_000
PIECE = 1 << 20

#: How byte-level tokenizers split a text, and the characters by which they write bytes: printable ones stand for themselves.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
WRITTEN = {i: i for i in _PRINTED} | dict(zip(sorted(set(range(256)) - _PRINTED), range(0x100, 0x200)))
_BYTES = "".join(chr(WRITTEN[i]) for i in range(256))

#: White space as tokenizers see it, and a word with what is before it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WIDE_SPACE = re.compile(r"\s\s")


def split_words(text: str) -> list[str]:
    """Keys of the words of `text`, each with the white space before it; no tokenizer joins two of them.

    Most words follow a single space or line break.  Their keys leave out the space, or begin with the line break.  The
    first word, and all words of texts with other white space, have \\0 and then the word as it is.
    """
    if "\0" in text or _WIDE_SPACE.search(text):
        return ["\0" + word for word in _WORD.findall(text)]
    words = text.replace("\n", " \n").split(" ")
    words[0] = "\0" + words[0]
    return words


def spelled(key: str) -> str:
    """The part of a text that a key stands for."""
    return key[1:] if key[:1] == "\0" else key if key[:1] == "\n" else " " + key


class Recent(dict):
    """Values of keys, computed by `learn` when they are first needed.

    `renew` forgets the keys that weren't needed since the last renewal, once there are over `size` others.
    """

    def __init__(self, size: int, learn: Callable[[str], object]):
        super().__init__()
        self.size, self.learn, self.older = size, learn, {}

    def __missing__(self, key: str):
        value = self.older.get(key)
        self[key] = value = self.learn(key) if value is None else value
        return value

    def renew(self) -> None:
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's file: `path`, or the 50k byte-level one in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shared_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The file's content for the executors, which may not see the driver's disk."""
    with open(tokenizer_file(path), encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class Encoder:
    """Encodes texts to little-endian 32-bit ids; strings of special tokens are ordinary text."""

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words = Recent(KEPT_WORDS, self._word)
        self.pieces = Recent(KEPT_PIECES, self._piece)
        self.tokens = [i.to_bytes(4, "little") for i in range(max(self.tokenizer.get_vocab().values()) + 1)]

    def ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text as bytes; null counts as empty."""
        part: list[str] = []
        size = 0
        for text in texts:
            part.append(text or "")
            size += len(part[-1])
            if size >= PIECE:
                yield from self._encode(part)
                part, size = [], 0
        yield from self._encode(part)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(self.words.__getitem__, split_words(text)))
        self.words.renew()
        self.pieces.renew()

    def _word(self, key: str) -> bytes:
        letters = key.rstrip(string.punctuation)
        if letters.isalpha():
            # Most words: a piece of letters with the space before it, then one of punctuation.
            word = self.pieces[" " + letters]
            return word if len(letters) == len(key) else word + self.pieces[key[len(letters) :]]
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(spelled(key))))

    def _piece(self, piece: str) -> bytes:
        written, _ = codecs.charmap_decode(piece.encode(), "strict", _BYTES)
        return b"".join([self.tokens[t.id] for t in self.model.tokenize(written)])


def encoder_for(content: str) -> Encoder:
    """The encoder that all tasks of a worker share, with the words it knows."""
    return held(("encoder", content), lambda: Encoder(content))
