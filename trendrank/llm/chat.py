"""Chat formatting of records in many layouts.

Records of different origin name and nest their prompts, answers and messages differently.
The set of field paths in a record, hashed, is its fingerprint, and says which declarative
mapping turns it into canonical turns. Turns are then written in one template, from which
they can be read back exactly, with a mask that says which text to learn from.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Mapping:
    """How one layout becomes turns. ``paths``: all its field paths. ``turns``: pairs of a
    role and the path of its text. Where ``each`` names a list, paths start at its items,
    and a role that starts with a dot is the path of the role itself."""

    paths: tuple[str, ...]
    turns: tuple[tuple[str, str], ...]
    each: str = ""


MAPPINGS = (
    Mapping(("role", "text"), ((".role", "text"),)),
    Mapping(("role", "content"), ((".role", "content"),)),
    Mapping(("prompt", "completion"), (("user", "prompt"), ("assistant", "completion"))),
    Mapping(("prompt", "response"), (("user", "prompt"), ("assistant", "response"))),
    Mapping(("question", "answer"), (("user", "question"), ("assistant", "answer"))),
    Mapping(("instruction", "output"), (("user", "instruction"), ("assistant", "output"))),
    Mapping(
        ("instruction", "input", "output"),
        (("user", "instruction"), ("user", "input"), ("assistant", "output")),
    ),
    Mapping(
        ("system", "instruction", "output"),
        (("system", "system"), ("user", "instruction"), ("assistant", "output")),
    ),
    Mapping(("messages[].role", "messages[].content"), ((".role", "content"),), each="messages"),
    Mapping(("conversations[].from", "conversations[].value"), ((".from", "value"),), each="conversations"),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """The paths of all leaves of a parsed record; items of a list share one path."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterator[str] | tuple[str, ...]) -> int:
    """A hash of a set of field paths, whatever their order and number."""
    import xxhash

    return xxhash.xxh3_64_intdigest("\n".join(sorted(set(paths))))


def at(record: object, path: str) -> object:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def canonical(record: object, mappings: dict[int, Mapping]) -> list[dict] | None:
    """The turns of a parsed record, or nothing if no mapping has its fingerprint."""
    mapping = mappings.get(fingerprint(field_paths(record)))
    if mapping is None:
        return None
    turns = []
    for item in at(record, mapping.each) if mapping.each else [record]:
        for role, path in mapping.turns:
            role = at(item, role[1:]) if role.startswith(".") else role
            text = at(item, path)
            text = "" if text is None else text if isinstance(text, str) else json.dumps(text, ensure_ascii=False)
            turns.append({"role": ROLES.get(role, role or ""), "text": text})
    return turns


def canonical_turns(record: Column, mappings: tuple[Mapping, ...] = MAPPINGS) -> Column:
    """Turns ``(role, text)`` of each JSON record. Null texts are empty. A record that is no
    JSON or has a layout without a mapping gets null, so that it can be told and kept."""
    known = {fingerprint(m.paths): m for m in mappings}

    @F.pandas_udf("array<struct<role:string,text:string>>")
    def turns(records: pd.Series) -> pd.Series:
        def one(text: str | None) -> list[dict] | None:
            try:
                return canonical(json.loads(text), known) if text is not None else None
            except ValueError:
                return None

        return pd.Series([one(r) for r in records], dtype=object)

    return turns(record)


# --- template --------------------------------------------------------------------------
# A turn is written as
#     <turn ROLE>
#     TEXT
#     </turn>
# In roles and texts a backslash goes before every backslash, "<turn" and "</turn", and in
# roles before ">". Only the template's own markers therefore follow a line break or begin a
# text without a backslash before them.

CONTROL = r"(\\|</?turn)"
HEADER = re.compile(r"<turn ((?:[^\\>]|\\.)*)>\n", re.DOTALL)
END = "\n</turn>\n"
unescape = re.compile(r"\\(.)", re.DOTALL).sub


def format_turns(turns: DataFrame, learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """``turns(role, text, ...)`` with ``formatted``, the turn in the template, and the loss
    mask: ``loss_start`` and ``loss_end`` bound the text to learn, in code points of
    ``formatted``. Both are null for roles that are not in ``learn``. A null role or text
    counts as empty."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    body = F.regexp_replace(text, CONTROL, r"\\$1")
    head = F.concat(F.lit("<turn "), F.regexp_replace(role, r"(\\|</?turn|>)", r"\\$1"), F.lit(">\n"))
    learnt = role.isin(*learn)
    return turns.withColumns(
        {
            "formatted": F.concat(head, body, F.lit(END)),
            "loss_start": F.when(learnt, F.char_length(head)),
            "loss_end": F.when(learnt, F.char_length(head) + F.char_length(body)),
        }
    )


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The roles and texts of formatted turns."""
    at = 0
    while at < len(text):
        head = HEADER.match(text, at)
        end = text.find(END, head.end()) if head else -1
        if end < 0:
            raise ValueError(f"no whole turn at character {at}")
        yield unescape(r"\1", head[1]), unescape(r"\1", text[head.end() : end])
        at = end + len(END)


def digest_conversations(conversations: DataFrame) -> DataFrame:
    """Formats ``conversations(conv_id, turn, role, text)``, reads the result back, and
    returns per conversation ``n_turns``, ``turns_sha256`` over each role and text with a line
    break after either, ``loss_chars`` and ``loss_sha256`` over the text under the loss mask,
    and ``formatted_chars``.

    Turns go by ``turn``, then role and text; nulls come first. A digest needs its turns in
    order, so those of one conversation pass through one task, turn by turn, and are never
    held together. Null ids form one conversation. Every row becomes a turn.
    """
    record = F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"})
    turns = conversations.select("conv_id", "turn", F.posexplode(canonical_turns(record)).alias("part", "t"))
    turns = format_turns(turns.select("conv_id", "turn", "part", "t.role", "t.text")).drop("text", "role")
    order = ["conv_id", "turn", "part", "formatted"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None

        def row() -> tuple:
            conv, n, turns_hash, chars, loss_hash, total = state
            return conv, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), total

        for batch in batches:
            out = []
            for conv, text, start, end in zip(batch.conv_id, batch.formatted, batch.loss_start, batch.loss_end, strict=True):
                conv = None if pd.isna(conv) else int(conv)
                if state is None or conv != now:
                    out += [row()] if state else []
                    now, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(text):
                    state[1] += 1
                    state[2].update(f"{role}\n{content}\n".encode())
                if not pd.isna(start):
                    learnt = unescape(r"\1", text[int(start) : int(end)])
                    state[3] += len(learnt)
                    state[4].update(learnt.encode())
                state[5] += len(text)
            yield pd.DataFrame(out, columns=names)
        if state:
            yield pd.DataFrame([row()], columns=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return turns.repartition("conv_id").sortWithinPartitions(*order).mapInPandas(digests, schema)
