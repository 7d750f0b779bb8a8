"""Chat formatting: typed content parts become one marked text, with attachments and a loss mask.

A turn is a role and a list of parts: text, image, audio or document. A visitor flattens the parts in order.
Text is escaped so that no control string survives in it; every other part becomes a placeholder, repeated once
for each token that the attachment takes, and is listed with its reference. Turns are rows, so formatting
spreads over all tasks however long a conversation is; ``read_conversations`` reads the result back one row at
a time in the order of turns and keeps nothing but running digests.

Defined results: null texts are empty; parts of unknown kind are an error. Turns with equal numbers are ordered
by role, then text. Null is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
PATCH, PATCHES_PER_TOKEN, AUDIO_TOKENS_PER_SECOND, TOKENS_PER_PAGE = 14, 4, 25, 256
PART_TYPE = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
TURN_TYPE = ("conv_id long, turn long, formatted string, loss_start int, loss_end int, "
             "attachments array<struct<kind: string, ref: string, at: int, tokens: int>>")


def escape(text: str) -> str:
    """Puts a backslash between "<" and "|", so no control string remains; those already there gain one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@dataclass
class PartVisitor:
    """Flattens the parts of one turn; ``pieces`` is the text so far, ``attachments`` what it refers to.

    Text parts that follow each other are escaped as one text, or control strings could be put together from them.
    """

    pieces: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    length: int = 0
    unescaped: list[str] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['kind']}", self.unknown)(part)

    def unknown(self, part: dict) -> None:
        raise ValueError(f"unknown kind of part: {part['kind']}")

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def end_text(self) -> None:
        self.add(escape("".join(self.unescaped)))
        self.unescaped = []

    def attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"kind": part["kind"], "ref": part["ref"], "at": self.length, "tokens": tokens})
        self.add(f"<|{part['kind']}|>" * tokens)

    def visit_text(self, part: dict) -> None:
        self.unescaped.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        patches = math.ceil((part["width"] or 1) / PATCH) * math.ceil((part["height"] or 1) / PATCH)
        self.attach(part, math.ceil(patches / PATCHES_PER_TOKEN))

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, math.ceil((part["seconds"] or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, TOKENS_PER_PAGE * (part["pages"] or 1))


def format_turn(role: str | None, parts: list[dict] | None) -> dict:
    """The marked text of one turn, the span under the loss mask and the attachments, all with positions in that text."""
    visitor = PartVisitor()
    visitor.add(f"{OPEN}{escape(role or '')}\n")
    start = visitor.length
    for part in parts or []:
        visitor.visit(part)
    visitor.end_text()
    end = visitor.length
    visitor.add(f"{CLOSE}\n")
    trained = role == TRAINED_ROLE
    return {"formatted": "".join(visitor.pieces), "loss_start": start if trained else 0, "loss_end": end if trained else 0, "attachments": visitor.attachments}


def format_conversations(turns: DataFrame) -> DataFrame:
    """Takes conv_id, turn, role and parts (an array of ``PART_TYPE``); returns a row for each turn, see ``TURN_TYPE``."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["formatted", "loss_start", "loss_end", "attachments"]
        types = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.struct([("kind", pa.string()), ("ref", pa.string()), ("at", pa.int32()), ("tokens", pa.int32())]))]
        for batch in batches:
            rows = [format_turn(role, parts) for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), *(pa.array([r[n] for r in rows], t) for n, t in zip(names, types))],
                names=["conv_id", "turn", *names])

    return turns.select("conv_id", "turn", "role", "parts").mapInArrow(formatted, TURN_TYPE)


def text_parts(text: str) -> F.Column:
    """A column of plain text as the only part of a turn."""
    return F.expr(f"array(named_struct('kind', 'text', 'text', `{text}`, 'ref', NULL, 'width', NULL, 'height', NULL, 'seconds', NULL, 'pages', NULL))").cast(f"array<{PART_TYPE}>")


class _Reading:
    """Running digests of one conversation."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.chars, self.loss_chars = conv_id, 0, 0, 0
        self.text, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int, loss_end: int) -> None:
        for role, text in re.findall(rf"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", formatted, re.DOTALL):
            self.turns += 1
            self.text.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        masked = unescape(formatted[loss_start:loss_end])
        self.loss.update(masked.encode())
        self.loss_chars += len(masked)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.text.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parses formatted turns back; a row for each conversation with sizes and digests of its turns and its trained text."""
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, types = None, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in schema.split(", ")]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if state is None or state.conv_id != conv_id:
                    if state is not None:
                        done.append(state.row())
                    state = _Reading(conv_id)
                state.add(*turn)
            if done:
                yield batch_of(done)
        if state is not None:
            yield batch_of([state.row()])

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").select(
        "conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, schema)
