"""Chat records of many layouts as turns, and turns as training text.

Every record's nested field paths are hashed to a fingerprint, and the
fingerprint selects a declarative mapping to turns. Turns are written with
control strings around them; the same strings inside a text are escaped, so the
formatted text can always be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


class Say(NamedTuple):
    """One turn: a fixed role and the fields whose texts make it, in order."""

    role: str
    fields: tuple[str, ...]


class Each(NamedTuple):
    """A turn for each element of a list (or for the record itself, if ``many``
    is empty), with its role and text fields."""

    many: str
    role: str
    text: str


#: Known layouts: the record's field paths, and its turns.
LAYOUTS: list[tuple[set[str], tuple[Say | Each, ...]]] = [
    ({"role", "text"}, (Each("", "role", "text"),)),
    ({"messages[].role", "messages[].content"}, (Each("messages", "role", "content"),)),
    ({"conversations[].from", "conversations[].value"}, (Each("conversations", "from", "value"),)),
    ({"prompt", "completion"}, (Say("user", ("prompt",)), Say("assistant", ("completion",)))),
    ({"prompt", "response"}, (Say("user", ("prompt",)), Say("assistant", ("response",)))),
    ({"instruction", "output"}, (Say("user", ("instruction",)), Say("assistant", ("output",)))),
    ({"instruction", "input", "output"}, (Say("user", ("instruction", "input")), Say("assistant", ("output",)))),
    ({"system", "prompt", "response"}, (Say("system", ("system",)), Say("user", ("prompt",)), Say("assistant", ("response",)))),
]

#: Other names of the same roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    """Hash of a set of nested field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}
_KNOWN = {path for paths, _ in LAYOUTS for path in paths}


def _told(paths: set[str]) -> set[str]:
    """``paths`` without fields that no layout has, such as a record's id. What
    lies inside a layout's field stays, so no part of a turn is passed over."""
    return {path for path in paths if any(path == k or path.startswith((f"{k}.", f"{k}[]")) for k in _KNOWN)}


def schema_paths(schema: T.DataType, at: str = "") -> set[str]:
    """Paths of the leaves of a Spark type; ``[]`` marks list elements."""
    if isinstance(schema, T.StructType):
        return {path for f in schema for path in schema_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}
    return schema_paths(schema.elementType, f"{at}[]") if isinstance(schema, T.ArrayType) else {at}


def record_paths(value: Any, at: str = "") -> set[str]:
    """The same for a parsed JSON value; an empty list has no element paths."""
    if isinstance(value, dict):
        return {path for k, v in value.items() for path in record_paths(v, f"{at}.{k}" if at else k)}
    if isinstance(value, list):
        return {path for v in value for path in record_paths(v, f"{at}[]")}
    return {at}


def _text(value: Any) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def record_turns(record: Any) -> list[dict[str, str]] | None:
    """Turns of a parsed JSON record; None if no mapping fits it."""
    mapping = MAPPINGS.get(fingerprint(_told(record_paths(record))))
    if mapping is None:
        return None
    turns = []
    for part in mapping:
        if isinstance(part, Say):
            turns.append({"role": part.role, "text": "\n".join(x for x in (_text(record[f]) for f in part.fields) if x)})
        else:
            for x in record[part.many] if part.many else [record]:
                turns.append({"role": ROLES.get(_text(x.get(part.role)), _text(x.get(part.role))), "text": _text(x.get(part.text))})
    return turns


def turns_of_records(records: DataFrame, column: str) -> DataFrame:
    """Add turns (array of role and text) to rows whose ``column`` holds JSON
    records of any known layouts. Null, broken and unknown records get null."""

    @F.arrow_udf("array<struct<role string, text string>>")
    def turns(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            try:
                out.append(record_turns(json.loads(text or "")))
            except json.JSONDecodeError:
                out.append(None)
        return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))

    return records.withColumn("turns", turns(column))


def turns_of_columns(records: DataFrame, columns: list[str]) -> Column:
    """The turns of typed ``columns``, by the fingerprint of their schema."""
    mapping = MAPPINGS.get(fingerprint(schema_paths(records.select(*columns).schema)))
    if mapping is None:
        raise ValueError(f"no mapping for the layout of {columns}")

    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role, F.lit(""))
        known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
        return F.struct(F.coalesce(known[role], role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    parts = []
    for part in mapping:
        if isinstance(part, Say):
            parts.append(F.array(turn(F.lit(part.role), F.concat_ws("\n", *[F.nullif(F.col(f), F.lit("")) for f in part.fields]))))
        elif part.many:
            parts.append(F.transform(part.many, lambda x, p=part: turn(x[p.role], x[p.text])))
        else:
            parts.append(F.array(turn(F.col(part.role), F.col(part.text))))
    return F.concat(*parts)


def escaped(text: Column) -> Column:
    r"""Text in which no control string can stand: '<|' becomes '<\|', and one
    more backslash goes between where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add formatted, loss_start and loss_length to rows with role and text.

    formatted is the turn's part of the training text; the parts of a
    conversation follow each other. The loss mask covers the escaped text of
    assistant turns (code points from loss_start within the part). Line breaks
    in a role are written as %0A. Null roles and texts count as empty.
    """
    role = F.replace(F.replace(F.coalesce("role", F.lit("")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(F.lit(START), escaped(role), F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    learned = F.col("role").eqNullSafe(LEARNED_ROLE)
    return turns.select(
        "*",
        F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.when(learned, F.length(head)).alias("loss_start"),
        F.when(learned, F.length(body)).otherwise(0).alias("loss_length"),
    )


_TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn in formatted text."""
    return [
        (unescaped(role).replace("%0A", "\n").replace("%25", "%"), unescaped(text)) for role, text in _TURN.findall(formatted)
    ]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read conversations back part by part; rows arrive in order."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, state = None, None

    def row() -> tuple:
        n, turns, loss_chars, loss, chars = state
        return current[0], n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

    def out(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate(kinds)], names)

    for batch in batches:
        done = []
        for conv_id, formatted, start, length in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))):
            if current != (conv_id,):
                if current:
                    done.append(row())
                current, state = (conv_id,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            learned = unescaped(formatted[start : start + length]) if length else ""
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(formatted)
        yield out(done)
    if current:
        yield out([row()])


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations and describe each as read back from its text.

    ``messages`` has one row per turn: conv_id, turn (its order), role and
    text. Returns conv_id, n_turns, turns_sha256 (of role, line break, text,
    line break for each turn), loss_chars and loss_sha256 (of the text under
    the loss mask, unescaped) and formatted_chars. Rows with equal turn are
    ordered by role and text, and repeated rows are turns of their own. Rows
    without conv_id form one conversation. A conversation is read as a stream
    of parts, so its length does not matter. An empty table gives no rows.
    """
    turns = messages.select("conv_id", "turn", F.posexplode(turns_of_columns(messages, ["role", "text"])).alias("part", "said"))
    formatted = format_turns(turns.select("conv_id", "turn", "part", "said.*"))
    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "part")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "formatted", "loss_start", "loss_length")
        .mapInArrow(
            _digests,
            "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
        )
    )
