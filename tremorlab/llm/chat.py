"""Format conversations for training from a declarative template, and parse them back.

The roles of a conversation drive a finite-state machine, which says whether
each turn may follow the one before. Each turn gives three text segments, its
opening mark, its text and its closing mark, and each segment says whether the
training loss counts it. Control strings inside texts are escaped, so a text can
never open or close a turn, and parsing gives back the original.

Turns are handled as a sorted stream, one at a time: a conversation of any
length needs memory for one turn only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorlab.session import fresh_path


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around a turn, strings that texts must not contain plainly, and the order of roles."""

    opening: str = "<|im_start|>"
    role_end: str = "\n"
    closing: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: frozenset = frozenset({"assistant"})
    #: Roles that may follow each role; "" is the start. A conversation may end anywhere.
    order: dict = field(default_factory=lambda: {
        "": {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})

    def escape(self, text: str) -> str:
        """Break up control strings with a backslash after their first character."""
        text = text.replace("\\", "\\\\")
        return re.sub("|".join(map(re.escape, self.controls)), lambda m: m.group()[0] + "\\" + m.group()[1:], text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The text segments of one turn, each with its loss flag."""
        name = self.escape(role).replace("\n", "\\\n")
        return [(self.opening + name + self.role_end, False), (self.escape(text), role in self.trained), (self.closing, False)]

    def parse(self, turn: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        found = re.fullmatch(re.escape(self.opening) + r"((?:[^\\\n]|\\.)*)" + re.escape(self.role_end) + "(.*)" + re.escape(self.closing), turn, re.DOTALL)
        if not found:
            raise ValueError("not a formatted turn")
        return self.unescape(found[1]), self.unescape(found[2])


SEGMENT_SCHEMA = "turn long, segment int, role string, text string, loss boolean, in_order boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id") -> DataFrame:
    """Format all turns and store them as text segments, in the order of ``id``, ``turn`` and ``segment``.

    ``turns`` has ``turn``, ``role`` and ``text``; turns with equal numbers are
    ordered by role and text, null numbers come last, and each turn is numbered
    anew from 0. Null text or role is empty. ``in_order`` is false for a turn whose
    role may not follow; such turns are formatted all the same.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    rows = rows.repartition("id").sortWithinPartitions("id", F.asc_nulls_last("turn"), "role", "text")

    def format_turns(batches):
        current, state, number = (), "", 0
        for batch in batches:
            out = []
            for i, (name, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")))):
                if current != (name,):
                    current, state, number = (name,), "", 0
                allowed = role in template.order.get(state, ())
                out += [(i, number, k, role, piece, loss, allowed) for k, (piece, loss) in enumerate(template.segments(role, text))]
                state, number = role, number + 1
            if out:
                at, *columns = zip(*out)
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.bool_(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(at)), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                                 names=["id", "turn", "segment", "role", "text", "loss", "in_order"])

    path = fresh_path(turns.sparkSession, "chat-segments")
    rows.mapInArrow(format_turns, f"id {id_type}, {SEGMENT_SCHEMA}").write.parquet(path)
    return turns.sparkSession.read.parquet(path)


def parsed_turns(segments: Iterator[tuple], template: ChatTemplate) -> Iterator[tuple]:
    """From (id, turn, text, loss) segments in order: (id, role, text, trained text, formatted length) of each turn."""
    key, parts, trained = None, [], []
    for name, turn, text, loss in segments:
        if key is not None and key != (name, turn):
            yield key[0], *template.parse("".join(parts)), template.unescape("".join(trained)), sum(map(len, parts))
            parts, trained = [], []
        key = (name, turn)
        parts.append(text)
        if loss:
            trained.append(text)
    if key is not None:
        yield key[0], *template.parse("".join(parts)), template.unescape("".join(trained)), sum(map(len, parts))


def read_conversations(segments: DataFrame, summarise, schema: str, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Parse stored segments and reduce each conversation's stream of turns to one row.

    ``summarise`` gets an iterator of (id, role, text, trained text, formatted
    length) over many conversations, each one's turns together and in order, and yields rows of ``schema``.
    """
    rows = segments.select("id", "turn", "segment", "text", "loss").repartition("id").sortWithinPartitions("id", "turn", "segment")

    def read(batches):
        stream = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "text", "loss"))))
        rows = []
        for row in summarise(parsed_turns(stream, template)):
            rows.append(row)
            if len(rows) == 10_000:
                yield _as_batch(rows)
                rows = []
        if rows:
            yield _as_batch(rows)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    target = to_arrow_schema(_parse_datatype_string(schema))
    _as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), target)], schema=target)
    return rows.mapInArrow(read, schema)
