"""Format chats for training: control marks around turns, placeholders for attachments, a loss mask.

A turn's content is a list of typed parts. A visitor turns them into one
string in order: text is escaped so that it can never read as a control mark,
and an image, sound or document becomes a numbered placeholder whose reference
and token count are recorded beside the text. Everything can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Tokens that one unit of an attachment takes in the model's input.
TILE_TOKENS, SECOND_TOKENS, PAGE_TOKENS = 256, 25, 600

PART = "struct<kind:string,text:string,uri:string,units:int>"
PIECES = (
    "conv_id long, turn long, piece string, loss_from int, loss_to int, "
    "attachments array<struct<place:int,kind:string,uri:string,tokens:long>>"
)
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Break up whatever could start a control mark, by a backslash after its ``<``."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


@dataclass
class ContentVisitor:
    """Flattens content parts into text, numbering attachments through a whole conversation."""

    placed: int = 0
    text: list[str] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)

    def visit(self, part: dict) -> None:
        handler = getattr(self, f"visit_{part['kind']}", None)
        if handler is None:
            raise ValueError(f"unknown kind of content: {part['kind']!r}")
        handler(part)

    def visit_text(self, part: dict) -> None:
        self.text.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self._attach(part, TILE_TOKENS)

    def visit_audio(self, part: dict) -> None:
        self._attach(part, SECOND_TOKENS)

    def visit_document(self, part: dict) -> None:
        self._attach(part, PAGE_TOKENS)

    def _attach(self, part: dict, tokens: int) -> None:
        self.placed += 1
        self._end_text()
        self.flat.append(f"<|{part['kind']}_{self.placed}|>")
        self.attachments.append(
            {"place": self.placed, "kind": part["kind"], "uri": part["uri"], "tokens": tokens * (part["units"] or 1)}
        )

    def _end_text(self) -> None:
        # Neighbouring texts are escaped as one, or a mark could form where they meet.
        self.flat.append(escape("".join(self.text)))
        self.text = []

    def flatten(self, parts: list[dict]) -> tuple[str, list[dict]]:
        """The content of one turn and its attachments."""
        self.flat, self.attachments = [], []
        for part in parts:
            self.visit(part)
        self._end_text()
        return "".join(self.flat), self.attachments


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, visitor = object(), ContentVisitor()
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["conv_id"] != conversation:
                conversation, visitor = row["conv_id"], ContentVisitor()
            content, attachments = visitor.flatten(row["parts"] or [])
            head = f"{START}{_role_line(row['role'] or '')}\n"
            learned = row["role"] == LEARNED_ROLE
            rows.append({
                "conv_id": conversation, "turn": row["turn"], "piece": f"{head}{content}{END}\n",
                "loss_from": len(head) if learned else 0, "loss_to": len(head) + len(content) if learned else 0,
                "attachments": attachments,
            })
        yield pa.RecordBatch.from_pylist(rows, schema=PIECES_ARROW)


PIECES_ARROW = pa.schema([
    ("conv_id", pa.int64()), ("turn", pa.int64()), ("piece", pa.string()), ("loss_from", pa.int32()), ("loss_to", pa.int32()),
    ("attachments", pa.list_(pa.struct([("place", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("tokens", pa.int64())]))),
])


def text_part(text: Column) -> Column:
    """A plain text as the only part of a turn; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).alias("uri"), F.lit(None).alias("units")).cast(PART))


def format_chats(turns: DataFrame) -> DataFrame:
    """The formatted piece of every turn; a conversation's pieces in order are its formatted text.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PART``).
    ``loss_from`` and ``loss_to`` bound the characters to learn, equal where
    there are none; marks are never learned. Turns with the same number are
    ordered by role and content; turns without a conversation form one. Rows
    stay sorted within partitions, and a conversation is streamed, so its
    length is not limited by memory.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "parts").repartition("conv_id")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "parts").mapInArrow(_format, PIECES)


def read_turn(piece: str) -> tuple[str, str]:
    """Role and content of a formatted turn, unescaped; placeholders stand as they are."""
    role, content = TURN.fullmatch(piece).groups()
    return _role(role), unescape(content)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def result() -> pa.RecordBatch:
        values = [conversation, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), formatted]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    n_turns = 0
    for batch in batches:
        done = []
        for conv, piece, a, b in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "loss_from", "loss_to"))):
            if not n_turns or conv != conversation:
                if n_turns:
                    done.append(result())
                conversation, n_turns, loss_chars, formatted = conv, 0, 0, 0
                said, learned = hashlib.sha256(), hashlib.sha256()
            role, text = read_turn(piece)
            loss = unescape(piece[a:b])
            said.update(f"{role}\n{text}\n".encode())
            learned.update(loss.encode())
            n_turns, loss_chars, formatted = n_turns + 1, loss_chars + len(loss), formatted + len(piece)
        yield from done
    if n_turns:
        yield result()


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text chats (``conv_id``, ``turn``, ``role``, ``text``) and sum up what reads back from them.

    Per conversation: turns, a digest of roles and texts, characters and
    digest of the text to learn, and the length of the formatted text.
    """
    pieces = format_chats(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    return pieces.mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
