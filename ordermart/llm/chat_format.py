"""Bringing conversations of various layouts into one training format, and reading it back."""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNED = "assistant"


class Layout(NamedTuple):
    """Where a record keeps its turns.

    ``turns`` are (role, field) pairs in order, for fields that hold one turn each. ``each`` names a list of turns
    that follow them, with the fields of role and text. ``optional`` fields may be missing.
    """

    turns: tuple[tuple[str, str], ...] = ()
    each: tuple[str, str, str] | None = None
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(each=("messages", "role", "content"), turns=(("system", "system"),), optional=("system",)),
    Layout(each=("conversations", "from", "value"), turns=(("system", "system"),), optional=("system",)),
    Layout(turns=(("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")),
           optional=("system", "input")),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "completion")), optional=("system",)),
    Layout(turns=(("system", "system"), ("user", "prompt"), ("assistant", "response")), optional=("system",)),
    Layout(turns=(("user", "question"), ("assistant", "answer"))),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _paths(layout: Layout) -> tuple[set[str], set[str]]:
    """The field paths that a layout always has, and those it may have."""
    single = {field for _, field in layout.turns}
    listed = {f"{layout.each[0]}[].{field}" for field in layout.each[1:]} if layout.each else set()
    return (single - set(layout.optional)) | listed, set(layout.optional)


_KNOWN = set().union(*(a | b for a, b in map(_paths, LAYOUTS)))


def fingerprint(paths: set[str]) -> str:
    """A digest of the field paths that matter to some layout."""
    return hashlib.sha256("\n".join(sorted(paths & _KNOWN)).encode()).hexdigest()


BY_FINGERPRINT = {
    fingerprint(always | set(some)): layout
    for layout in LAYOUTS
    for always, optional in [_paths(layout)]
    for n in range(len(optional) + 1)
    for some in itertools.combinations(sorted(optional), n)
}


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all fields of a record that aren't null; ``[]`` stands for the members of a list."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()), set())
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value), set())
    return set() if value is None else {path}


def turns_of(record: dict) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a record by the layout that its fingerprint selects; None if no layout fits."""
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(record)))
    if layout is None:
        return None
    turns = [(role, str(record[field])) for role, field in layout.turns if record.get(field) is not None]
    if layout.each:
        name, role, text = layout.each
        turns += [(str(t.get(role) or ""), str("" if t.get(text) is None else t[text])) for t in record[name] if t]
    return [(ROLES.get(role, role), text) for role, text in turns]


def parsed(record: str | None) -> object:
    """The value of a JSON text; None if it is NULL or no JSON."""
    try:
        return json.loads(record or "null")
    except (ValueError, RecursionError):
        return None


def escape(text: str) -> str:
    """A text without ``<`` and ``>``, so that it can't hold a mark of the template."""
    return text.replace("\\", "\\\\").replace("<", "\\l").replace(">", "\\g")


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return "\\".join(part.replace("\\l", "<").replace("\\g", ">") for part in text.split("\\\\"))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The training text of some turns, and from where to where in it the model learns."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"<turn {escape(role)}>\n", escape(text)
        if role == LEARNED:
            mask.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "\n</turn>\n"]
        at += sum(map(len, parts[-3:]))
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns in a training text."""
    turns = []
    for part in formatted.split("<turn ")[1:]:
        role, _, rest = part.partition(">\n")
        turns.append((unescape(role), unescape(rest.removesuffix("\n</turn>\n"))))
    return turns


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts, masks = [], []
        for record in batch.column("record"):
            value = parsed(record.as_py())
            turns = turns_of(value) if isinstance(value, dict) else None
            text, mask = (None, None) if turns is None else format_turns(turns)
            texts.append(text)
            masks.append(mask and [{"start": a, "end": b} for a, b in mask] if mask else mask)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(masks, kind)], ["conv_id", "formatted", "mask"])


def format_records(records: DataFrame) -> DataFrame:
    """Format ``records`` (conv_id, record), each a JSON object in one of LAYOUTS.

    The fields that a record has select its layout; fields that no layout knows make no difference. Returns conv_id,
    formatted and mask, the (start, end) spans of the assistant's texts in code points. Both are NULL for a record that is NULL,
    is no JSON or fits no layout. One row per row; other columns are ignored.
    """
    kind = records.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, formatted string, mask array<struct<start:long,end:long>>"
    return records.select("conv_id", "record").mapInArrow(_format, schema)


def records_of_turns(rows: DataFrame) -> DataFrame:
    """One record for each conversation of a table with a row for each turn (conv_id, turn, role, text).

    Turns are in order of ``turn``, those of equal number in order of role and text, with NULL first. Repeated rows are
    repeated turns. A NULL role or text is empty. A conversation has to fit in a row. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    messages = F.transform(
        F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("content")))
    return rows.groupBy("conv_id").agg(F.to_json(F.struct(messages.alias("messages"))).alias("record"))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for formatted, mask in zip(batch.column("formatted").to_pylist(), batch.column("mask").to_pylist(), strict=True):
            turns = read_turns(formatted or "")
            told = "".join(f"{role}\n{text}\n" for role, text in turns)
            learned = "".join(unescape((formatted or "")[span["start"]:span["end"]]) for span in mask or [])
            rows.append((len(turns), hashlib.sha256(told.encode()).hexdigest(), len(learned),
                         hashlib.sha256(learned.encode()).hexdigest(), len(formatted or "")))
        columns = zip(*rows, strict=True) if rows else [()] * 5
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
            ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as one row per turn, and digest what is read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role and text of each turn, each followed by a line break), loss_chars and
    loss_sha256 (of the texts the model learns) and formatted_chars.
    """
    formatted = format_records(records_of_turns(rows))
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(_read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, "
                                "loss_chars long, loss_sha256 string, formatted_chars long")
