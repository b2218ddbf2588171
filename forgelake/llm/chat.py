"""Chat formatting with a grammar round trip.

Each turn is written as ``<|im_start|>role``, a newline, the text, and
``<|im_end|>`` with a newline.  A deterministic parser reads the result back.
Where it doesn't recover the very role and text, because a text holds control
strings or looks escaped, that text is escaped, and the result is read again.
A conversation's formatted text is its turns' segments one after the other, so
turns are formatted where they lie and a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_PLAIN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_SEGMENT = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)

SEGMENTS = "conv_id long, turn long, segment string, loss_start long, loss_end long"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    r"""Put one more backslash into each ``<|``, ``<\|``, ``<\\|`` and so on."""
    return _PLAIN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted text; None if it isn't well formed."""
    turns, at = [], 0
    while at < len(formatted):
        found = _SEGMENT.match(formatted, at)
        if not found or START in found[2]:
            return None
        turns.append((_unescape_role(found[1]), unescape(found[2])))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """The segment of one turn, and where its text starts and ends in it."""
    for head, body in ((role, text), (_escape_role(role), escape(text))):
        segment = f"{START}{head}\n{body}{END}\n"
        if parse(segment) == [(role, text)]:
            start = len(START) + len(head) + 1
            return segment, start, start + len(body)
    raise ValueError(f"this turn doesn't survive formatting: {role[:80]!r}, {text[:80]!r}")


def format_turns(conversations: DataFrame) -> DataFrame:
    """One segment per row of (conv_id, turn, role, text), with the span of
    code points in it that training learns from (NULL for other roles).

    NULL roles and texts count as empty, repeated rows are kept, other columns
    are ignored.  A conversation's text is its segments in the order of turn.
    """
    ship_package(conversations.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            segments = [render(role or "", text or "") for role, text in zip(rows["role"], rows["text"], strict=True)]
            learnt = [role == TRAINED_ROLE for role in rows["role"]]
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": batch["conv_id"],
                    "turn": batch["turn"],
                    "segment": pa.array([s[0] for s in segments], pa.string()),
                    "loss_start": pa.array([s[1] if keep else None for s, keep in zip(segments, learnt, strict=True)], pa.int64()),
                    "loss_end": pa.array([s[2] if keep else None for s, keep in zip(segments, learnt, strict=True)], pa.int64()),
                }
            )

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(run, SEGMENTS)


class _Digest:
    """Running digests of one conversation, read back from its segments."""

    def __init__(self) -> None:
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, segment: str, start: int | None, end: int | None) -> None:
        for role, text in parse(segment) or ():
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        if start is not None:
            learnt = unescape(segment[start:end])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.formatted_chars += len(segment)

    def row(self, conv_id: int | None) -> tuple:
        return conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns and their digest, characters
    under the loss mask and their digest, and formatted characters.

    Segments stream through in order, so a task holds one batch at a time
    however long a conversation is.  Turns of equal number are taken in the
    order of their segments.
    """
    ship_package(segments.sparkSession)
    names = [part.split()[0] for part in DIGESTS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            done = []
            columns = (batch[name].to_pylist() for name in ("conv_id", "segment", "loss_start", "loss_end"))
            for conv_id, segment, start, end in zip(*columns, strict=True):
                if digest is None or conv_id != at:
                    if digest is not None:
                        done.append(digest.row(at))
                    at, digest = conv_id, _Digest()
                digest.add(segment, start, end)
            if done:
                yield _batch(done)
        if digest is not None:
            yield _batch([digest.row(at)])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    ordered = segments.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    return ordered.mapInArrow(run, DIGESTS)
