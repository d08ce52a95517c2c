"""Rule filters are Spark SQL predicates over the decoded event columns.

Spark parses and analyzes every filter; this module only prepares the text:

* a text column compared with a number literal is read as a trimmed decimal
  number, so ``MAC > 0`` is unknown (not an error) for a hex MAC;
* a backslash in a ``LIKE`` pattern is an ordinary character;
* string literals are masked while classifying a filter, so a literal that
  contains ``OR`` or ``LIKE`` stays plain text.
"""

from __future__ import annotations

import re

from pyspark.sql.types import StringType, StructType

from .text import DECIMAL_TEXT

_STRING_LITERAL = re.compile(r"'(?:[^'\\]|\\.|'')*'|\"(?:[^\"\\]|\\.)*\"")
_NUMBER = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_OPERATOR = r"(?:==|!=|<>|<=|>=|=|<|>)"
_IDENT = r"`?[A-Za-z_][A-Za-z0-9_]*`?"


def is_blank(text: str | None) -> bool:
    return text is None or text.strip() == ""


def mask_literals(text: str) -> str:
    """Replace the inside of string literals by spaces, keeping positions."""
    return _STRING_LITERAL.sub(lambda m: m.group(0)[0] + " " * (len(m.group(0)) - 2) + m.group(0)[-1], text)


def has_boolean_connective(text: str) -> bool:
    return re.search(r"\b(AND|OR)\b", mask_literals(text), re.IGNORECASE) is not None


def has_like(text: str) -> bool:
    return re.search(r"\bLIKE\b", mask_literals(text), re.IGNORECASE) is not None


def is_simple_comparison(text: str) -> bool:
    masked = mask_literals(text)
    return not (has_boolean_connective(text) or has_like(text) or "(" in masked or ")" in masked)


def _numeric_view(name: str) -> str:
    pattern = DECIMAL_TEXT.replace("\\", "\\\\")  # SQL text reads a backslash as an escape
    return f"(CASE WHEN trim({name}) RLIKE '{pattern}' THEN try_cast(trim({name}) AS DOUBLE) END)"


def _literal_backslashes(text: str) -> str:
    """In LIKE patterns only ``%`` and ``_`` are special: double each backslash and name another escape character."""
    masked, pieces, last = mask_literals(text), [], 0
    for m in re.finditer(r"(?i)\bLIKE\s+('[^']*'|\"[^\"]*\")(?!\s*ESCAPE\b)", masked):
        pattern = text[m.start(1):m.end(1)]
        if "\\" in pattern:
            escape = next(c for c in "!#~^|@" + "".join(map(chr, range(0xE000, 0xF8FF))) if c not in pattern)
            pieces += [text[last:m.start(1)], pattern.replace("\\", "\\\\"), f" ESCAPE '{escape}'"]
            last = m.end(1)
    return "".join(pieces) + text[last:]


def prepare_predicate(text: str | None, schema: StructType) -> str:
    """SQL text of a rule filter ready for ``F.expr``; blank filters keep every row."""
    if is_blank(text):
        return "1=1"
    text = _literal_backslashes(text)
    text_columns = {f.name.lower() for f in schema.fields if isinstance(f.dataType, StringType)}
    masked = mask_literals(text)
    pattern = re.compile(
        rf"(?P<lid>{_IDENT})(?P<lop>\s*{_OPERATOR}\s*)(?P<lnum>{_NUMBER})(?![\w.])"
        rf"|(?<![\w.])(?P<rnum>{_NUMBER})(?P<rop>\s*{_OPERATOR}\s*)(?P<rid>{_IDENT})"
    )
    pieces: list[str] = []
    last = 0
    for m in pattern.finditer(masked):
        ident = m.group("lid") or m.group("rid")
        if ident.strip("`").lower() not in text_columns:
            continue
        pieces.append(text[last:m.start()])
        if m.group("lid"):
            pieces.append(_numeric_view(ident) + text[m.start("lop"):m.end()])
        else:
            pieces.append(text[m.start():m.start("rid")] + _numeric_view(ident))
        last = m.end()
    pieces.append(text[last:])
    return "".join(pieces)
