"""Chat formatting: records of any known layout become turns of one chat template.

The layout of a JSON record is recognised by its fingerprint, the hash of its
nested field paths.  A fingerprint selects a :class:`Layout`, which says where
roles and texts are; a new source needs a new layout and no code.

Each turn becomes a segment of the template::

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped by a backslash, and
:func:`parse` undoes that exactly.  The loss mask of a segment is the span of an
assistant's text, without control strings.

A conversation is the concatenation of its segments in order, so no row and no
task has to hold a whole conversation.  A null text or role is an empty one.  A
record of no known layout gives one row without segment, so that it can be found.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

START, END = "<|im_start|>", "<|im_end|>"
TRAINED = "assistant"
_OPEN = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_SEGMENT = re.compile(r"<\|im_start\|>(.*?)\n(.*)<\|im_end\|>\n", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``turns`` lists (role, path of the text) in order.  For a list of messages,
    ``each`` is the path of the list, and roles start with a dot: the field of a
    message that holds the role."""

    name: str
    turns: tuple[tuple[str, str], ...]
    each: str = ""

    def paths(self) -> frozenset[str]:
        if not self.each:
            return frozenset(x.removeprefix(".") for turn in self.turns for x in turn[not turn[0].startswith(".") :])
        return frozenset(f"{self.each}[].{x.removeprefix('.')}" for turn in self.turns for x in turn)


LAYOUTS = (
    Layout("prompt_completion", (("user", "prompt"), (TRAINED, "completion"))),
    Layout("prompt_response", (("user", "prompt"), (TRAINED, "response"))),
    Layout("question_answer", (("user", "question"), (TRAINED, "answer"))),
    Layout("prompt", (("user", "prompt"),)),
    Layout("completion", ((TRAINED, "completion"),)),
    Layout("instruction", (("user", "instruction"), (TRAINED, "output"))),
    Layout("instruction_input", (("system", "instruction"), ("user", "input"), (TRAINED, "output"))),
    Layout("message", ((".message.role", "message.content"),)),
    Layout("role_text", ((".role", "text"),)),
    Layout("messages", ((".role", "content"),), each="messages"),
    Layout("conversations", ((".from", "value"),), each="conversations"),
)
ROLES = {"human": "user", "gpt": TRAINED}  # other names of the roles


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all leaves of a JSON value; list items share the path ``[]``."""
    if isinstance(value, dict) and value:
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterator[str] | frozenset[str]) -> int:
    return xxh64_intdigest("\n".join(sorted(set(paths))))


@lru_cache(maxsize=8)
def _by_fingerprint(layouts: tuple[Layout, ...]) -> dict[int, Layout]:
    return {fingerprint(layout.paths()): layout for layout in layouts}


def _get(record: dict, path: str) -> str:
    for key in path.split("."):
        record = record[key]
    return "" if record is None else record if isinstance(record, str) else json.dumps(record, ensure_ascii=False)


def turns(record: str | None, layouts: tuple[Layout, ...] = LAYOUTS) -> tuple[str | None, list[tuple[str, str]]]:
    """(name of the layout, [(role, text), ...]); no name if the layout is unknown."""
    try:
        value = json.loads(record or "null")
    except ValueError:
        return None, []
    layout = _by_fingerprint(layouts).get(fingerprint(field_paths(value)))
    if layout is None:
        return None, []
    found = []
    for message in _items(value, layout.each):
        for role, path in layout.turns:
            name = _get(message, role[1:]) if role.startswith(".") else role
            found.append((ROLES.get(name, name) if layout.each else name, _get(message, path)))
    return layout.name, found


def _items(value: dict, each: str) -> list[dict]:
    return value[each] if each else [value]


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def segment(role: str, text: str) -> tuple[str, int, int]:
    """(segment, start, end): the formatted turn and the span under the loss mask, empty for all but the assistant."""
    head = f"{START}{escape(role).replace('\\', '\\\\').replace('\n', '\\n')}\n"
    body = escape(text)
    end = len(head) + len(body)
    return f"{head}{body}{END}\n", len(head) if role == TRAINED else end, end


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of a segment, exactly as they were before formatting."""
    role, text = _SEGMENT.fullmatch(formatted).groups()
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return unescape(role), unescape(text)


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Segments of ``records`` (conv_id, turn, record as JSON).

    Gives (conv_id, turn, part, layout, segment, loss_start, loss_end); ``part``
    numbers the turns of one record."""
    keys = [T.StructField(c, records.schema[c].dataType) for c in ("conv_id", "turn")]
    fields = [("part", T.LongType()), ("layout", T.StringType()), ("segment", T.StringType()), ("loss_start", T.LongType()), ("loss_end", T.LongType())]
    schema = T.StructType(keys + [T.StructField(*f) for f in fields])

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for at, record in enumerate(batch["record"]):
                layout, found = turns(record, layouts)
                rows += [(at, part, layout, *segment(*turn)) for part, turn in enumerate(found)] or [(at, 0, layout, None, 0, 0)]
            made = pd.DataFrame(rows, columns=["at", *(f[0] for f in fields)])
            owners = batch[["conv_id", "turn"]].iloc[made.pop("at").astype(int)].reset_index(drop=True)
            yield pd.concat([owners, made], axis=1)

    return records.select("conv_id", "turn", F.col("record").cast("string").alias("record")).mapInPandas(convert, schema)


def digest_chats(segments: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its segments.

    Gives conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for
    each turn), loss_chars and loss_sha256 (all text under the loss mask) and
    formatted_chars.  Segments stream through in order, so the memory needed does
    not depend on the length of a conversation."""
    schema = T.StructType(
        [T.StructField("conv_id", segments.schema["conv_id"].dataType)]
        + [
            T.StructField(name, kind)
            for name, kind in [
                ("n_turns", T.LongType()),
                ("turns_sha256", T.StringType()),
                ("loss_chars", T.LongType()),
                ("loss_sha256", T.StringType()),
                ("formatted_chars", T.LongType()),
            ]
        ]
    )

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, totals, all_turns, trained = None, [0, 0, 0], sha256(), sha256()

        def row() -> tuple:
            return current[0], totals[0], all_turns.hexdigest(), totals[1], trained.hexdigest(), totals[2]

        for batch in batches:
            done = []
            for conversation, formatted, start, end in zip(batch["conv_id"], batch["segment"], batch["loss_start"], batch["loss_end"]):
                key = None if pd.isna(conversation) else conversation
                if current != (key,):
                    if current:
                        done.append(row())
                    current, totals, all_turns, trained = (key,), [0, 0, 0], sha256(), sha256()
                role, text = parse(formatted)
                masked = unescape(formatted[start:end])
                all_turns.update(f"{role}\n{text}\n".encode())
                trained.update(masked.encode())
                totals = [totals[0] + 1, totals[1] + len(masked), totals[2] + len(formatted)]
            yield pd.DataFrame(done, columns=schema.names)
        if current:
            yield pd.DataFrame([row()], columns=schema.names)

    ordered = segments.where("segment is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "segment")
    return ordered.select("conv_id", "segment", "loss_start", "loss_end").mapInPandas(read, schema)
