"""Chat records of many layouts as one training format with a loss mask, and back."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
SPANS = "array<struct<start: long, end: long>>", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
TURNS = "array<struct<role: string, text: string>>", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
NUMBER, TEXT, TEXTS = ("long", pa.int64()), ("string", pa.string()), ("array<string>", pa.list_(pa.string()))
TRAINED_ROLE = "assistant"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that chat templates and tokenizers treat as control tokens; none may appear inside a text.
CONTROL = re.compile(r"(?<=<)(\\*)(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>)|(?<=\[)(\\*)(?=/?INST\])")
HIDDEN = re.compile(r"(?<=<)\\(\\*)(?=\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>)|(?<=\[)\\(\\*)(?=/?INST\])")


@dataclass(frozen=True)
class Layout:
    """Where a kind of record keeps its turns.

    Either `each` names a list whose items have a role and a text, or `fixed` lists (role, paths) of turns
    that every record has; the texts of several paths are joined by an empty line. `[]` in a path stands for
    all items of a list. `roles` renames the record's roles.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: dict[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        items = {f"{self.each}[].{p}" for p in (self.role, self.text)} if self.each else set()
        return items | {p for _, paths in self.fixed for p in paths}

    def turns(self, record: dict) -> list[Turn]:
        if self.each:
            items = list(values(record, f"{self.each}[]"))
            roles = [as_text(next(values(x, self.role), None)) for x in items]
            return [(self.roles.get(r, r), "".join(map(as_text, values(x, self.text)))) for r, x in zip(roles, items)]
        return [(role, "\n\n".join(as_text(t) for p in paths for t in values(record, p))) for role, paths in self.fixed]


SYSTEM = ("system", ("system",))
LAYOUTS = (
    Layout("messages", each="messages", role="role", text="content"),
    Layout("message parts", each="messages", role="role", text="content[].text"),
    Layout("shared chats", each="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
    Layout("prompt", fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("prompt with system", fixed=(SYSTEM, ("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout("instruction with input", fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)


def as_text(value: object) -> str:
    """A text as it is, null as an empty one, anything else as JSON."""
    return value if isinstance(value, str) else "" if value is None else json.dumps(value)


def values(value: object, path: str) -> Iterator:
    """What lies at a path, in order; nothing where a field is missing."""
    name, _, rest = path.partition(".")
    key = name.removesuffix("[]")
    if not isinstance(value, dict) or key not in value:
        return
    found = value[key]
    for item in found if name.endswith("[]") and isinstance(found, list) else [found]:
        if rest:
            yield from values(item, rest)
        else:
            yield item


def field_paths(value: object, path: str = "") -> Iterator[str]:
    """Paths of all fields of a record that hold plain values."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from field_paths(inner, f"{path}.{key}" if path else key)
    elif isinstance(value, list):
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(paths: Iterable[str]) -> int:
    """A 63-bit hash of a set of field paths."""
    return int.from_bytes(blake2b("\n".join(sorted(set(paths))).encode("utf-8", "replace"), digest_size=8).digest()) >> 1


def format_turns(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """One text with marked turns, and the spans (start, end) of it that a model learns to write.

    A control string inside a text gets a backslash after its first character, or one more if it has some.
    """
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{OPEN}{quote(role)}\n", CONTROL.sub(lambda m: m[0] + "\\", text)
        if role == TRAINED_ROLE:
            spans.append({"start": size + len(head), "end": size + len(head) + len(body)})
        parts += [head, body, f"{CLOSE}\n"]
        size += len(head) + len(body) + len(CLOSE) + 1
    return "".join(parts), spans


def plain(text: str) -> str:
    """A piece of a formatted text with its control strings as they were."""
    return HIDDEN.sub(lambda m: m[1] or m[2] or "", text)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that `format_turns` wrote."""
    turns = []
    for part in formatted.split(f"{CLOSE}\n")[:-1]:
        role, _, text = part.removeprefix(OPEN).partition("\n")
        turns.append((unquote(role), plain(text)))
    return turns


def format_chats(records: DataFrame, record_col: str, id_col: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """(id, schema_id, layout, formatted, loss) for each record, a JSON object in `record_col`.

    The fields that any of `layouts` uses name a record's schema: the hash of their nested paths,
    `schema_id`, picks the layout that turns the record into canonical turns (role, text). Other fields are
    ignored. `formatted` marks and escapes the turns, and `loss` lists the spans (start, end, in code points)
    of the assistant's texts. Null texts and roles are empty. Records that are null, no JSON object or of no
    known layout stay, with a null layout and text. Repeated and null ids are records too.
    """
    known = set().union(*(x.paths() for x in layouts))
    by_schema = {fingerprint(x.paths()): x for x in layouts}

    def convert(text: str | None) -> tuple:
        try:
            record = json.loads(text or "null")
        except ValueError:
            record = None
        schema = fingerprint(known.intersection(field_paths(record))) if isinstance(record, dict) else None
        if schema not in by_schema:
            return schema, None, None, None
        layout = by_schema[schema]
        return schema, layout.name, *format_turns(layout.turns(record))

    return _converted(records, [id_col, record_col], convert, {"schema_id": NUMBER, "layout": TEXT, "formatted": TEXT, "loss": SPANS})


def read_chats(chats: DataFrame, id_col: str) -> DataFrame:
    """(id, turns, trained, n_chars) read back from `formatted` and `loss`.

    `turns` are the turns, `trained` the texts under the loss mask, `n_chars` the length of `formatted`.
    """
    def read(text: str | None, loss: list | None) -> tuple:
        if text is None:
            return None, None, None
        turns = [{"role": role, "text": said} for role, said in read_turns(text)]
        return turns, [plain(text[span["start"]:span["end"]]) for span in loss], len(text)

    return _converted(chats, [id_col, "formatted", "loss"], read, {"turns": TURNS, "trained": TEXTS, "n_chars": NUMBER})


def _converted(rows: DataFrame, columns: list[str], convert: Callable[..., tuple], made: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """The first of `columns`, and `convert` of the others with the types of `made`."""
    rows = rows.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(columns)))
    names = [columns[0], *made]

    def converted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [convert(*row) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            results = zip(*found) if found else [()] * len(made)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, (_, t) in zip(results, made.values()))], names)

    kinds = [rows.schema["_0"].dataType.simpleString(), *(kind for kind, _ in made.values())]
    return rows.mapInArrow(converted, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))
