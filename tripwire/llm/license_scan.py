"""License statements by conditional compression.

License texts and the notices that files carry are found first, by runs of words that they share with a text, however
its lines are wrapped or marked as comments.  Of the rest, each sentence that speaks of licensing, on one line or a few,
is compressed alone, and again with each known statement as a raw zstandard dictionary.  The statement that saves most
is the likeliest source; it counts if the words that differ are few and none of them names another license or version.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Statements by SPDX identifier.
STATEMENTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Released under the 3-Clause BSD License."),
    ("BSD-2-Clause", "Released under the 2-Clause BSD License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
)
_BSD_CONDITIONS = """\
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NAMES = """\
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """\
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_GNU = """\
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""
#: License texts, their grants alone, and notices by SPDX identifier, each with the words that none of its copies changes.
TEXTS = (
    ("MIT", _MIT, ()),
    ("MIT", _MIT[:_MIT.index("The above")], ()),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER, ()),
    ("BSD-2-Clause", _BSD_CONDITIONS + _BSD_DISCLAIMER, ("endorse",)),
    ("BSD-3-Clause", _BSD_CONDITIONS + _BSD_NAMES, ()),
    ("BSD-2-Clause", _BSD_CONDITIONS, ("endorse",)),
    *((name, _GNU.format(kind, version), ("lesser", "library", "affero", "1", "2", "3")) for name, kind, version in (
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
        ("AGPL-3.0", "Affero ", "3"))),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", ("2", "0")),
)
#: Words in a run that a text must share with a license text, and words between two such runs of one copy.
RUN, GAP = 5, 40
#: Lines over which a short statement may be wrapped.
WRAPPED = 4
#: Words that tell licenses apart; one of them more or less makes another license.
TELLING = {"apache", "mit", "bsd", "gnu", "lesser", "affero", "mozilla", "cc0", "cc", "by", "sa", "nc", "nd",
           "1", "2", "3", "4", "0", "5", "non", "not", "no"}
#: Share of words that an accepted sentence has in common with its statement.
LEAST_COMMON = 0.8

TEXT_CUE = re.compile(r"(?i)licen[sc]e|redistribution|free of charge")
CUE = re.compile(r"(?i)licen[sc]e|permission is hereby|public domain|\bCC0\b")
SENTENCE_END = re.compile(r"(?<=[.!?;])[^\S\n]+(?=[^\W\d_a-z])")
WORD = re.compile(r"[^\W_]+")


class Finding(NamedTuple):
    license: str
    sentence: str
    saved: float  # share of the compressed size that the statement saves
    changes: str  # words that differ, - for missing and + for added ones


@lru_cache(maxsize=1)
def _compressors() -> tuple[zstandard.ZstdCompressor, list[zstandard.ZstdCompressor]]:
    with_statement = lambda text: zstandard.ZstdCompressor(
        level=19, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return zstandard.ZstdCompressor(level=19), [with_statement(text) for _, text in STATEMENTS]


@lru_cache(maxsize=1)
def _runs() -> dict[tuple[str, ...], dict[int, list[int]]]:
    """The license texts that hold each run of words, with its places there."""
    runs: dict[tuple[str, ...], dict[int, list[int]]] = {}
    for k, (_, text, _) in enumerate(TEXTS):
        words = WORD.findall(text.lower())
        for place in range(len(words) - RUN + 1):
            runs.setdefault(tuple(words[place:place + RUN]), {}).setdefault(k, []).append(place)
    return runs


def wording_changes(statement: str, sentence: str) -> tuple[float, list[str]]:
    """Share of words in common, and the words that differ."""
    a, b = (WORD.findall(text.lower()) for text in (statement, sentence))
    changes, common = [], 0
    for kind, a0, a1, b0, b1 in SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            common += a1 - a0
        else:
            changes += [f"-{word}" for word in a[a0:a1]] + [f"+{word}" for word in b[b0:b1]]
    return 2 * common / max(1, len(a) + len(b)), changes


def _saved(passage: str, dictionary: str) -> float:
    """Share of the compressed size that a license text saves."""
    data = passage.encode("utf-8", "surrogatepass")
    known = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return 1 - len(zstandard.ZstdCompressor(level=19, dict_data=known).compress(data)) / len(_compressors()[0].compress(data))


def license_texts(text: str) -> list[tuple[int, int, Finding]]:
    """(start, end, finding) of each license text or notice in a text, in order and apart from each other."""
    places = [(m.start(), m.end()) for m in WORD.finditer(text)]
    words = [text[start:end].lower() for start, end in places]
    copies: dict[int, list[list[int]]] = {}  # license text: first word, last word and last place of each copy
    for at in range(len(words) - RUN + 1):
        for k, known in _runs().get(tuple(words[at:at + RUN]), {}).items():
            own = copies.setdefault(k, [])
            ahead = [place for place in known if own and place > own[-1][2]]
            if not own or at - own[-1][1] > GAP or 2 * known[-1] < own[-1][2]:
                own.append([at, at + RUN - 1, known[0]])
            elif ahead:
                own[-1][1:] = at + RUN - 1, ahead[0]
    judged = []
    for k, own in copies.items():
        name, known, fixed = TEXTS[k]
        for first, last, _ in own:
            start, end = places[first][0], places[last][1]
            common, changes = wording_changes(known, text[start:end])
            if common >= LEAST_COMMON and not {word[1:] for word in changes} & set(fixed):
                judged.append((common * (last - first), start, end + (text[end:end + 1] in tuple(".;:")), k, changes))
    found: list[tuple[int, int, Finding]] = []
    for _, start, end, k, changes in sorted(judged, key=lambda x: -x[0]):
        if all(end <= a or b <= start for a, b, _ in found):
            passage = text[start:end]
            found.append((start, end, Finding(TEXTS[k][0], passage, _saved(passage, TEXTS[k][1]), " ".join(changes))))
    return sorted(found, key=lambda x: x[0])


def _statement(sentence: str) -> Finding | None:
    """The known statement that a sentence makes, if any."""
    if not CUE.search(sentence):
        return None
    data = sentence.encode("utf-8", "surrogatepass")
    alone, with_statements = _compressors()
    plain = len(alone.compress(data))
    saved = [1 - len(c.compress(data)) / plain for c in with_statements]
    # Statements that save about as much as the best one are told apart by their wording.
    close = [k for k, s in enumerate(saved) if s > 0 and s >= max(saved) - 0.15]
    judged = [(*wording_changes(STATEMENTS[k][1], sentence), k) for k in close]
    judged = [x for x in judged if x[0] >= LEAST_COMMON and not {word[1:] for word in x[1]} & TELLING]
    if not judged:
        return None
    _, changes, best = max(judged, key=lambda x: (x[0], saved[x[2]]))
    return Finding(STATEMENTS[best][0], sentence.strip(), saved[best], " ".join(changes))


def _statements(text: str) -> Iterator[Finding]:
    """Short statements, each on one line or wrapped over a few."""
    lines = [SENTENCE_END.split(line) for line in text.split("\n")] if CUE.search(text) else []
    alone = [[_statement(sentence) for sentence in line] for line in lines]
    at = 0
    while at < len(lines):
        yield from filter(None, alone[at])
        following = at + 1
        if not alone[at][-1]:
            # The last sentence of a line may go on, over whole lines, to the first one of a later line.
            joined = lines[at][-1]
            for after in range(at + 1, min(at + WRAPPED, len(lines))):
                if alone[after][0]:
                    break
                joined += "\n" + lines[after][0]
                wrapped = _statement(joined)
                if wrapped:
                    yield wrapped
                    following = after
                    break
                if len(lines[after]) > 1:
                    break
        at = following


def scan(text: str) -> list[Finding]:
    """License texts, notices and statements of a text, in order."""
    found, at = [], 0
    for start, end, finding in license_texts(text) if TEXT_CUE.search(text) else []:
        found += [*_statements(text[at:start]), finding]
        at = end
    return found + list(_statements(text[at:]))


def license_statements(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, license, sentence, saved, changes): a row for each license statement in a text.

    Null and empty texts have none.  Repeated rows and repeated statements are all reported.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key.as_py(), *finding) for key, text in zip(batch["doc_id"], batch["text"]) for finding in scan(text.as_py())]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.string(), pa.float64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["doc_id", "license", "sentence", "saved", "changes"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    return rows.mapInArrow(run, "doc_id long, license string, sentence string, saved double, changes string")
