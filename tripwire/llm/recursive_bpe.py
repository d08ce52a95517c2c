"""Byte-level BPE over a document table, with DuckDB recursion inside each partition.

A text is cut into pieces by the vocabulary's split pattern.  A recursive query takes each distinct piece apart
into token positions, joins neighbouring tokens with the merge table and contracts the leftmost pairs of the
smallest rank, until no piece changes.  Inside the query a token is one character, so contracting is replacing
text.  Decoding looks each token up in the vocabulary and aggregates them in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode white space, as a character class.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: The character of token 0; the others follow.  Token characters are never mixed with those of a text.
FIRST = 0x10000
#: Stretches and pieces that a Python worker remembers, twice at most: when it has met so many new ones, it forgets
#: those that it has not met since the last time.
REMEMBERED = 200_000
#: Characters from which a piece is cut up before it is encoded.
LONG_PIECE = 100
#: Characters that are encoded, and tokens that are decoded, at a time.
ENCODED_AT_ONCE = 500_000
DECODED_AT_ONCE = 1_000_000

CONTRACT = """
WITH RECURSIVE state(piece, tokens) USING KEY (piece) AS (
    SELECT piece, tokens FROM pieces
  UNION
    SELECT piece, replace(any_value(tokens), arg_min(pair, merged), min(merged))
    FROM (SELECT piece, tokens, unnest(list_slice(split, 1, len(split) - 1)) || unnest(list_slice(split, 2, len(split))) AS pair
          FROM (SELECT piece, tokens, string_split(tokens, '') AS split FROM state))
    JOIN merges USING (pair)
    GROUP BY piece)
SELECT tokens FROM state ORDER BY piece
"""
JOIN_IN_ORDER = """
SELECT coalesce(list_aggregate(list_transform(ids, lambda id: tokens[id + 1]), 'string_agg', ''), '')
FROM encoded, vocabulary ORDER BY document
"""


class Codec:
    """Encoder and decoder of one vocabulary, with a DuckDB connection of its own."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines()) if token}
        parts = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        char = lambda rank: chr(FIRST + rank)
        self.of_byte = {byte: char(ranks[bytes([byte])]) for byte in range(256)}
        self.split = regex.compile(SPLIT).findall
        # White space only ever splits off before it, so these stretches are cut into pieces one by one.
        self.stretches = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+\Z").findall
        self.known: dict[str | bytes, bytes] = {}
        self.before: dict[str | bytes, bytes] = {}
        self.ranks = ranks
        self.lengths: dict[bytes, list[int]] = {}
        for start, size in sorted({(t[:2], len(t)) for t in ranks if len(t) > 1}, reverse=True):
            self.lengths.setdefault(start, []).append(size)
        self.db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        self._create("merges", pair=[char(a) + char(b) for a, b, _ in parts], merged=[char(rank) for *_, rank in parts])
        by_id = {rank: token.decode("latin-1") for token, rank in ranks.items()}
        self._create("vocabulary", tokens=[[by_id.get(rank) for rank in range(max(by_id) + 1)]])

    def _create(self, name: str, **columns: list) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS FROM given").execute("DROP VIEW given")

    def _pieces(self, stretch: str) -> list[str | bytes]:
        """The pieces of a stretch; long ones are cut up further, into bytes."""
        one_word = (stretch[1:] if stretch[0] == " " else stretch).isalpha()
        pieces = [stretch] if one_word else self.split(stretch)
        if len(stretch) < LONG_PIECE:
            return pieces
        return [part for piece in pieces for part in (self._cut(piece) if len(piece) >= LONG_PIECE else (piece,))]

    def _cut(self, piece: str) -> Iterator[bytes]:
        """Cut a piece wherever no token of the vocabulary spans the cut, as nothing is ever merged across it."""
        data = piece.encode("utf-8", "surrogatepass")
        start = reach = 0
        for at in range(len(data)):
            if at == reach and at > start:
                yield data[start:at]
                start = at
            longest = next((n for n in self.lengths.get(data[at:at + 2], ()) if data[at:at + n] in self.ranks), 1)
            reach = max(reach, at + longest)
        yield data[start:]

    def _learn(self, stretches: set[str]) -> None:
        """Encode the stretches of text, and the pieces in them, that are not known yet."""
        parts = {stretch: self._pieces(stretch) for stretch in stretches}
        new = list(self._unknown({piece for pieces in parts.values() for piece in pieces}))
        data = (piece if isinstance(piece, bytes) else piece.encode("utf-8", "surrogatepass") for piece in new)
        tokens = [piece.decode("latin-1").translate(self.of_byte) for piece in data]
        self.db.register("pieces", pa.table({"piece": pa.array(range(len(new)), pa.int64()), "tokens": pa.array(tokens, pa.string())}))
        for piece, (merged,) in zip(new, self.db.execute(CONTRACT).fetchall(), strict=True):
            self.known[piece] = (np.frombuffer(merged.encode("utf-32-le"), np.int32) - FIRST).tobytes()
        for stretch, pieces in parts.items():
            if len(pieces) > 1 or pieces[0] != stretch:
                self.known[stretch] = b"".join(map(self.known.__getitem__, pieces))

    def _unknown(self, needed: set) -> set:
        """What is not known of the needed; what was known before is taken over."""
        missing = needed - self.known.keys()
        again = missing & self.before.keys()
        self.known.update((key, self.before[key]) for key in again)
        return missing - again

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        cut = list(map(self.stretches, texts))
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        self._learn(self._unknown(set().union(*cut)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, stretches)), np.int32) for stretches in cut]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        self.db.register("encoded", pa.table({"document": pa.array(range(len(ids)), pa.int64()), "ids": ids}))
        return [text.encode("latin-1") for text, in self.db.execute(JOIN_IN_ORDER).fetchall()]


@lru_cache(maxsize=2)
def codec(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def _slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of rows whose sizes sum up to about the limit; a larger row is a run of its own."""
    at = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]]) if len(sizes) else []
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield slice(int(start), int(end))


def _encoded(batch: pa.Array, ranks_file: bytes) -> Iterator[pa.ListArray]:
    batch = batch.fill_null("")
    for part in _slices(pc.utf8_length(batch).to_numpy(zero_copy_only=False), ENCODED_AT_ONCE):
        ids = codec(ranks_file).encode(batch[part].to_pylist())
        yield pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))


def _decoded(ids: pa.ListArray, ranks_file: bytes) -> Iterator[pa.Array]:
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    for part in _slices(sizes, DECODED_AT_ONCE):
        yield pa.array(codec(ranks_file).decode(ids[part]), pa.binary())


def encode(text: Column, ranks_file: bytes) -> Column:
    """Token ids of each text, an empty array for null and empty texts.  ``ranks_file``: content of a .tiktoken file."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _encoded(batch, ranks_file)
    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks_file: bytes) -> Column:
    """The bytes that token ids stand for, empty for null and empty arrays.  Ids outside the vocabulary stand for nothing."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from _decoded(batch, ranks_file)
    return F.arrow_udf(run, "binary")(ids)


def round_trip(text: Column, ranks_file: bytes) -> Column:
    """Struct of a text's ``ids``, as by ``encode``, and the ``bytes`` that they decode to, with one vocabulary in memory."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in _encoded(batch, ranks_file):
                texts = pa.concat_arrays(list(_decoded(ids, ranks_file)))
                yield pa.StructArray.from_arrays([ids, texts], ["ids", "bytes"])
    return F.arrow_udf(run, "struct<ids:array<int>,bytes:binary>")(text)
