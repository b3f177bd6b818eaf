"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

A rank file lists token bytes and their merge rank.  Each byte is written as one character of its
own, each token becomes a piece of a sentencepiece BPE model with its negative rank as score, and the
model leaves its input unnormalised: merging by the best score then merges by the lowest rank.  Texts
are split by :data:`SPLIT`, each match is encoded by itself, and decoding looks token bytes up by id.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, functions as F

#: The split pattern that belongs to the rank files. White space is spelled out: ``\s`` also matches
#: U+001C to U+001F in Python.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded matches a worker remembers before it starts anew.
REMEMBERED = 250_000
#: Character that stands for byte 0; the other bytes follow.
FIRST_CHAR = 0x100

BYTE_CHARS = {b: FIRST_CHAR + b for b in range(256)}


def varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message."""
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def as_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def read_tokens(path: str) -> list[bytes]:
    """The token bytes of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}
    return [ranks[i] for i in range(len(ranks))]


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks, with an unknown piece last."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [field(1, as_chars(t).encode()) + field(2, float(-i)) + field(3, normal) for i, t in enumerate(tokens)]
    pieces.append(field(1, b"<unk>") + field(2, 0.0) + field(3, unknown))
    trainer = field(3, bpe) + field(40, len(tokens))
    normalizer = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)
    return b"".join(field(1, p) for p in pieces) + field(2, trainer) + field(3, normalizer)


class Encoder:
    """Encodes texts to packed 32-bit ids."""

    def __init__(self, tokens: list[bytes]):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.whole = {t: i for i, t in enumerate(tokens)}
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def packed(self, text: str) -> bytes:
        parts = self.split(text)
        new = list({p for p in parts if p not in self.known})
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(parts))
        raw = [p.encode() for p in new]
        merged = self.model.encode([as_chars(r) for r in raw], num_threads=1) if raw else []
        for part, r, ids in zip(new, raw, merged, strict=True):
            # A match that is a token as it stands is never split, whatever merges lead to it.
            self.known[part] = struct.pack(f"<{len(ids)}i", *ids) if r not in self.whole else struct.pack("<i", self.whole[r])
        return b"".join(map(self.known.__getitem__, parts))




def encode(text: Column, ranks: str) -> Column:
    """The token ids of ``text`` as array<int>; null counts as empty.

    ``ranks`` is the rank file's path on the machine that plans the job; its tokens travel with the tasks.
    """
    tokens = read_tokens(ranks)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(tokens)
        for texts in batches:
            packed = [own.packed(t.as_py() or "") for t in texts]
            ends = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return ids(text)


def decode(ids: Column, ranks: str) -> Column:
    """The bytes that the token ids stand for; null gives null."""
    tokens = read_tokens(ranks)

    @F.arrow_udf("binary")
    def back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([None if x.values is None else b"".join(map(tokens.__getitem__, x.values.to_pylist())) for x in lists],
                           pa.binary())

    return back(ids)


def with_tokens(docs: DataFrame, ranks: str, text: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the whole text in column ``name``."""
    return docs.withColumn(name, encode(F.col(text), ranks))
