"""Conversations as training text, with a mask of what the model learns to say.

A template declares how each role's turns are marked, whether their text counts for the loss, and
which role may follow. A finite-state machine walks through the turns of a conversation, emits text
segments with their loss flags and notes the first turn that is out of order. Control strings inside
texts are escaped, so the turns can always be read back from the output.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Turn:
    """How one role's turns are marked, and which roles may speak next."""
    open: str
    close: str
    loss: bool = False
    then: tuple[str, ...] = ()


@dataclass(frozen=True)
class Template:
    turns: dict[str, Turn]
    first: tuple[str, ...]
    #: Marks of turns of any other role: before its name, between name and text, after the text.
    other: tuple[str, str, str] = ("[ROLE]", "[/ROLE]", "[/TURN]")
    _marked: re.Pattern = field(init=False, repr=False)

    def __post_init__(self):
        marks = {m for t in self.turns.values() for m in (t.open, t.close)} | set(self.other)
        first, rest = {re.escape(m[0]) for m in marks}, "|".join(sorted(re.escape(m[1:]) for m in marks))
        object.__setattr__(self, "_marked", re.compile(rf"([{''.join(sorted(first))}])(\\*)(?={rest})"))

    def escape(self, text: str) -> str:
        """``text`` without control strings: each gets one more backslash after its first character."""
        return self._marked.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._marked.sub(lambda m: m[1] + m[2][1:], text)

    def segments(self, turns: Iterable[tuple[str, str]]) -> tuple[list[tuple[str, bool]], int | None]:
        """Text segments with loss flags for ``(role, text)`` turns, and the number (from 0) of the first
        turn that is out of order, if any. Turns of an unknown role are always out of order."""
        out, allowed, wrong = [], self.first, None
        for number, (role, text) in enumerate(turns):
            if role not in allowed and wrong is None:
                wrong = number
            turn = self.turns.get(role) or Turn(self.other[0] + self.escape(role) + self.other[1], self.other[2])
            out += [(turn.open, False), (self.escape(text), turn.loss), (turn.close, False)]
            allowed = turn.then
        return out, wrong

    def read(self, text: str) -> Iterator[tuple[str, str]]:
        """The ``(role, text)`` turns of a formatted conversation."""
        at = 0
        while at < len(text):
            for role, turn in self.turns.items():
                if text.startswith(turn.open, at):
                    start, close = at + len(turn.open), turn.close
                    break
            else:
                middle = text.index(self.other[1], at)
                role, close = self.unescape(text[at + len(self.other[0]):middle]), self.other[2]
                start = middle + len(self.other[1])
            end = text.index(close, start)
            yield role, self.unescape(text[start:end])
            at = end + len(close)


INSTRUCTION = Template(
    turns={
        "system": Turn("<<SYS>>", "<</SYS>>", then=("user",)),
        "user": Turn("[INST]", "[/INST]", then=("assistant",)),
        "assistant": Turn("<s>", "</s>", loss=True, then=("user",)),
    },
    first=("system", "user"),
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """``conv_id, segments, wrong_turn`` for every conversation of ``turns`` (``conv_id, turn, role, text``).

    ``segments`` (text, loss) joined are the training text; ``wrong_turn`` is the number of the first turn
    out of order, NULL where the order is right. No conversation is dropped. Turns go by ``turn``, NULL
    first, then by role and text; repeated rows stay. NULL roles and texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                made, wrong = template.segments((t["role"], t["text"]) for t in batch.column(1)[k].as_py())
                yield pa.record_batch([batch.column(0).slice(k, 1),
                                       pa.array([[{"text": t, "loss": loss} for t, loss in made]], segment),
                                       pa.array([wrong], pa.int32())], names=["conv_id", "segments", "wrong_turn"])

    segment = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))
    kind = turns.schema["conv_id"].dataType.simpleString()
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return whole.mapInArrow(run, f"conv_id {kind}, segments array<struct<text string, loss boolean>>, wrong_turn int")


def read_back(formatted: DataFrame, template: Template = INSTRUCTION) -> DataFrame:
    """Digests of formatted conversations, taken from their text alone: turns, what the loss covers
    (unescaped), and the length in code points."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for segments in batch.column(1):
                parts = segments.as_py()
                text = "".join(p["text"] for p in parts)
                turns = list(template.read(text))
                learned = "".join(template.unescape(p["text"]) for p in parts if p["loss"])
                said = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.record_batch([batch.column(0), *map(pa.array, columns, (pa.int64(), pa.string()) * 2 + (pa.int64(),)),
                                   batch.column(2)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "wrong_turn"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, wrong_turn int")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation formatted, and read back from the output."""
    return read_back(format_conversations(turns))
