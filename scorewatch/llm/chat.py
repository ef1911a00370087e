r"""Chat text for training, with a loss mask, that reads back to exactly the turns it was made from.

The grammar of a formatted conversation, a row of turns:

    user       [INST] text [/INST]
    assistant  <s>text</s>
    system     [SYS] text [/SYS]
    any other  [ROLE] role [TEXT] text [/ROLE]

Text between the control strings holds none of them.  A turn is written as it is and parsed; if the parser doesn't
recover it, its control strings are escaped by a backslash after their first character (`<\/s>`), and it is parsed
again.  Reading takes one backslash off, so texts that hold escaped control strings already come back too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAMES = r"(/?(?:INST|SYS|ROLE)\]|TEXT\]|/?s>)"
_CONTROL = re.compile(r"[\[<]" + _NAMES)
_ANY = re.compile(r"([\[<])(\\*)" + _NAMES)
_ESCAPED = re.compile(r"([\[<])\\(\\*)" + _NAMES)

#: What stands before and after a turn's text.
_MARKS = {"user": ("[INST] ", " [/INST]"), "assistant": ("<s>", "</s>"), "system": ("[SYS] ", " [/SYS]")}
_ROLE, _TEXT, _END = "[ROLE] ", " [TEXT] ", " [/ROLE]"
_OPEN = {before: (role, after) for role, (before, after) in _MARKS.items()}

#: A conversation longer than this many characters is written in several parts, each of whole turns.
PART = 1 << 22


def escape(text: str) -> str:
    return _ANY.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _until(formatted: str, at: int, mark: str) -> int:
    """Where the text that starts at `at` ends; -1 when another control string than `mark` comes first."""
    found = _CONTROL.search(formatted, at)
    end = found.start() - mark.index(found[0]) if found and found[0] in mark else -1
    return end if end >= at and formatted.startswith(mark, end) else -1


def parse(formatted: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text, and the text's place in `formatted` for each turn; None if it breaks the grammar."""
    turns, at = [], 0
    while at < len(formatted):
        start = next((x for x in (*_OPEN, _ROLE) if formatted.startswith(x, at)), None)
        if start is None:
            return None
        at += len(start)
        role, after = _OPEN.get(start, ("", _END))
        if start == _ROLE:
            end = _until(formatted, at, _TEXT)
            if end < 0:
                return None
            role, at = unescape(formatted[at:end]), end + len(_TEXT)
        end = _until(formatted, at, after)
        if end < 0:
            return None
        turns.append((role, unescape(formatted[at:end]), at, end))
        at = end + len(after)
    return turns


def render(role: str, text: str) -> str:
    """One turn, escaped as far as the parser needs to recover it."""
    own_role, own_text = role, text
    while True:
        before, after = _MARKS.get(role, (_ROLE + own_role + _TEXT, _END))
        formatted = before + own_text + after
        if [turn[:2] for turn in parse(formatted) or []] == [(role, text)]:
            return formatted
        own_role, own_text = escape(own_role), escape(own_text)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, part, pieces, spans, size = None, 0, [], [], 0

    def made() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [{"conv_id": current[0], "part": part, "formatted": "".join(pieces), "loss": spans}], schema=_FORMATTED)

    for batch in batches:
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conv_id,) or size > PART:
                if current:
                    yield made()
                part = part + 1 if current == (conv_id,) else 0
                current, pieces, spans, size = (conv_id,), [], [], 0
            turn = render(role, text)
            if role == "assistant":
                before, after = _MARKS[role]
                spans.append({"start": size + len(before), "end": size + len(turn) - len(after)})
            pieces.append(turn)
            size += len(turn)
    if current:
        yield made()


_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, part, formatted, loss) from turns (conv_id, turn, role, text); `loss` has the spans to train on.

    Turns are ordered by turn, then role and text; null turns come first.  Null roles and texts count as empty.  Turns
    without a conv_id form one conversation.  Repeated rows are repeated turns.  Other columns are ignored.  A
    conversation's parts follow each other in one partition, and no more than one part is in memory.
    """
    rows = turns.select(F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    schema = "conv_id long, part int, formatted string, loss array<struct<start: long, end: long>>"
    return rows.select("conv_id", "role", "text").mapInArrow(_format, schema)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done, current = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if row["part"] == 0:
                current = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
                done.append(current)
            turns = parse(row["formatted"])
            for role, text, _, _ in turns:
                current["turns"].update(f"{role}\n{text}\n".encode())
            for span in row["loss"]:
                text = unescape(row["formatted"][span["start"] : span["end"]])
                current["loss"].update(text.encode())
                current["loss_chars"] += len(text)
            current["n_turns"] += len(turns)
            current["formatted_chars"] += len(row["formatted"])
        if len(done) > 1000:
            yield _digests(done[:-1])
            done = done[-1:]
    if done:
        yield _digests(done)


def _digests(done: list[dict]) -> pa.RecordBatch:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = [(d["conv_id"], d["n_turns"], d["turns"].hexdigest(), d["loss_chars"], d["loss"].hexdigest(), d["formatted_chars"]) for d in done]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of the turns and of the trained text, read back from the output of `format_conversations`."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.mapInArrow(_digest, schema)
