"""Token counts of texts of any length, by encoding overlapping chunks and splicing them where they agree.

Two neighbouring chunks both encode their overlap.  Where a space follows something else, the vocabulary's split
pattern always cuts, whatever stands around: a token boundary there, in both encodings, is one of the whole text
too.  The chunks are spliced at the first such place; where there is none, the overlap grows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwire.llm.recursive_bpe import SPACE, SPLIT

#: Characters of a chunk, and of its overlap with the next at first.
CHUNK = 16_384
OVERLAP = 256
#: White space that is encoded by itself from this length on; the split pattern would go back through all of it.
LONG_SPACE = 4_096


def _byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else the next from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + k): byte for k, byte in enumerate(others)}


class Counter:
    """Counts tokens as the tokenizers library does with the same byte-level BPE file."""

    def __init__(self, tokenizer_file: bytes):
        content = json.loads(tokenizer_file)
        special = {token["content"]: token["id"] for token in content["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): rank
                 for token, rank in content["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("counter", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.whole = tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.long_spaces = re.compile(f"[{SPACE}]{{{LONG_SPACE},}}")
        self.lengths = np.zeros(self.encoding.max_token_value + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        for token, rank in special.items():
            self.lengths[rank] = len(token.encode())

    def _encode(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all", disallowed_special=())

    def _ends(self, text: str) -> np.ndarray:
        """Offset in bytes at which each token ends."""
        return np.cumsum(self.lengths[self._encode(text)])

    def count(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
        """Tokens of a text.  A run of white space is one piece, less its last character if anything follows."""
        total = start = 0
        for run in self.long_spaces.finditer(text):
            end = run.end() - (run.end() < len(text))
            total += self._count(text[start:run.start()], chunk, overlap) + len(self.whole.encode_ordinary(text[run.start():end]))
            start = end
        return total + self._count(text[start:], chunk, overlap)

    def _count(self, text: str, chunk: int, overlap: int) -> int:
        total = start = 0  # tokens before, and character at which the open chunk starts
        while len(text) - start > chunk + overlap:
            shared = overlap
            while (cut := self._splice(text, start, start + chunk, shared)) is None:
                shared *= 2
            total += cut[0]
            start = cut[1]
        return total + len(self._encode(text[start:]))

    def _splice(self, text: str, start: int, middle: int, overlap: int) -> tuple[int, int] | None:
        """Tokens from ``start`` to the first stable boundary after ``middle``, and that boundary."""
        left = text[start:middle + overlap]
        if middle + overlap >= len(text):
            return len(self._encode(left)), len(text)
        shared = left[middle - start:]
        before = len(left[:middle - start].encode())
        ends = self._ends(left)
        common = np.intersect1d(ends[ends > before] - before, self._ends(shared))
        data = np.frombuffer(shared.encode(), np.uint8)
        common = common[(common > 0) & (common < len(data))]
        stable = common[(data[common] == 32) & (data[common - 1] > 32) & (data[common - 1] < 127)]
        if not len(stable):
            return None
        at = int(stable[0])
        return int(np.searchsorted(ends, before + at)) + 1, middle + len(data[:at].tobytes().decode())


@lru_cache(maxsize=2)
def counter(tokenizer_file: bytes) -> Counter:
    return Counter(tokenizer_file)


def count_tokens(text: Column, tokenizer_file: bytes) -> Column:
    """Tokens of each whole text as a long, 0 for null and empty texts.

    ``tokenizer_file``: content of a tokenizers .json file of a byte-level BPE.  Special tokens written in a text
    count as one token each, and none are added.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            count = counter(tokenizer_file).count
            yield pa.array([count(text.as_py() or "") for text in batch], pa.int64())
    return F.arrow_udf(run, "long")(text)
