"""Chat records of different layouts as one training text, with a mask over what the model learns.

A record is JSON.  The paths of its nested fields, hashed, are its fingerprint, which picks the layout: a
declaration of where the turns are.  Turns are then written one after the other as

    <s>role[INST]text</s>      a turn the model reads
    <s>role[/INST]text</s>     a turn it learns to write

Where a text looks like one of the control strings, also one escaped before, a backslash is put after the
first character; taking one away gives the text back.

A null or missing role or text counts as empty, and a number is written as in JSON.  A record that is null
or no JSON object gives null; one of an unknown layout gives null beside its fingerprint, so that a layout
can be declared for it.  Records are taken one by one, so repeated ones are all kept.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

LEARNED = "assistant"
OPEN, READ, LEARN, CLOSE = "<s>", "[INST]", "[/INST]", "</s>"
CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
TURN = re.compile(r"<s>(.*?)(\[/?INST\])(.*?)</s>", re.DOTALL)

Turn = tuple[str, str]


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    With ``turns``, the fields ``role`` and ``text`` of each element of that list; otherwise the fields that
    ``fields`` names, in its order, each with the role it stands for.  ``roles`` renames roles.
    """

    fields: tuple[tuple[str, str], ...] = ()
    turns: str = ""
    role: str = ""
    text: str = ""
    roles: dict[str, str] = field(default_factory=dict)

    def examples(self) -> list[dict]:
        """Records of every form that the layout has."""
        if self.turns:
            return [{self.turns: [{self.role: "", self.text: ""}]}, {self.turns: []}]
        return [{name: "" for name, _ in self.fields}]

    def read(self, record: dict) -> list[Turn]:
        if self.turns:
            pairs = [(as_text(t.get(self.role)), as_text(t.get(self.text))) for t in record[self.turns]]
        else:
            pairs = [(role, as_text(record[name])) for name, role in self.fields]
        return [(self.roles.get(role, role), text) for role, text in pairs]


LAYOUTS = (
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout(turns="messages", role="role", text="content"),
    Layout(turns="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
)


def as_text(value: object) -> str:
    """A field's text; half a surrogate pair, which no text can hold, becomes a replacement character."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value)
    return text.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace")


def paths(value: object, path: str = "") -> Iterator[str]:
    """The path of every field in ``value``; elements of a list share theirs."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from paths(inner, f"{path}.{json.dumps(name)}")
    elif isinstance(value, list):
        yield f"{path}["
        for inner in value:
            yield from paths(inner, f"{path}[]")
    else:
        yield path


def fingerprint(record: object) -> str:
    return hashlib.sha256("\n".join(sorted(set(paths(record)))).encode()).hexdigest()[:16]


def identified(record: str | None) -> tuple[str | None, object]:
    """The fingerprint of a JSON object and the object itself."""
    try:
        value = json.loads(record or "null")
        return (fingerprint(value), value) if isinstance(value, dict) else (None, None)
    except (ValueError, RecursionError):
        return None, None


def escaped(text: str) -> str:
    return CONTROL.sub(r"\1\\\2\3", text)


def unescaped(text: str) -> str:
    return CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def written(turns: Iterable[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The training text, and where in it the model learns, in characters."""
    parts, learned, at = [], [], 0
    for role, text in turns:
        head = OPEN + escaped(role) + (LEARN if role == LEARNED else READ)
        body = escaped(text)
        if role == LEARNED:
            learned.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), learned


def read_turns(formatted: str) -> list[Turn]:
    """The turns that a training text was written from."""
    return [(unescaped(role), unescaped(text)) for role, _, text in TURN.findall(formatted)]


FORMATTED = "struct<fingerprint:string,formatted:string,learned:array<struct<start:int,end:int>>>"
ARROW_FORMATTED = pa.struct([
    ("fingerprint", pa.string()), ("formatted", pa.string()),
    ("learned", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def formatted_chat(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A record's ``fingerprint``, its training text as ``formatted``, and the spans ``learned`` of it."""
    known = {fingerprint(e): x for x in layouts for e in x.examples()}

    @F.arrow_udf(FORMATTED)
    def form(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for records in batches:
            rows = []
            for r in records:
                mark, value = identified(r.as_py())
                text, learned = written(known[mark].read(value)) if mark in known else (None, None)
                rows.append({"fingerprint": mark, "formatted": text, "learned": learned})
            yield pa.array(rows, ARROW_FORMATTED)

    return form(record)


TURNS = "struct<turns:array<struct<role:string,text:string>>,learned:string>"
ARROW_TURNS = pa.struct([
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string()),
])


def turns_of(formatted: Column, learned: Column) -> Column:
    """What a training text says: its ``turns``, and the text under the mask as ``learned``."""

    @F.arrow_udf(TURNS)
    def back(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, own in zip(texts.to_pylist(), spans.to_pylist()):
                rows.append(None if text is None else {
                    "turns": [{"role": r, "text": t} for r, t in read_turns(text)],
                    "learned": "".join(unescaped(text[s["start"] : s["end"]]) for s in own)})
            yield pa.array(rows, ARROW_TURNS)

    return back(formatted, learned)


def with_chat(records: DataFrame, record: str = "record", name: str = "chat") -> DataFrame:
    """``records`` with the training text, its mask and the layout's fingerprint in column ``name``."""
    return records.withColumn(name, formatted_chat(F.col(record)))
