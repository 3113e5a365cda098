"""Personal data in texts, found from anchors that are expanded by small parsers.

An Aho-Corasick automaton finds at-signs, plus signs, digits, schemes and cue words in one pass over a text.
Each anchor is expanded to the stretch of characters that could belong to it, and the stretch is parsed and
validated there, so that the cost does not depend on how long runs of other characters are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repeatwise.llm.spans import SPANS, span_report
from repeatwise.llm.tables import free_name, read
from repeatwise.llm.words import slices

#: Kinds that are always searched, in the order of spans with the same start.
BASE_KINDS = ["email", "ip", "card", "phone"]
#: Bank accounts (IBAN with valid check digits) and user names with passwords in URLs.
KINDS = [*BASE_KINDS, "iban", "login"]

_ANCHORS = {"@": "email", "+": "phone", "://": "login", "IBAN": "iban", **dict.fromkeys("0123456789", "number")}

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[\s:]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_LOGIN = re.compile(r"://([^\s/?#@:]+:[^\s/?#@]+)@")


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue, kind in _ANCHORS.items():
        found.add_word(cue, (kind, len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def text_spans(text: str, anchors: ahocorasick.Automaton) -> list[tuple[int, int, str, int]]:
    """(start, rank, kind, end) of the personal data in one text, ordered. Matches of a kind don't overlap."""
    found: list[tuple[int, int, str, int]] = []
    add = lambda kind, start, end: found.append((start, KINDS.index(kind), kind, end))
    email_end = dotted_end = digits_end = 0
    for last, (kind, length) in anchors.iter(text):
        at = last - length + 1
        if kind == "number":
            if at >= dotted_end:
                run = _DOTTED.match(text, at)
                dotted_end = run.end()
                # Every four parts in turn are one match, as none may overlap.
                parts, begin = run[0].split("."), at
                for i in range(0, len(parts) - 3, 4):
                    four = parts[i : i + 4]
                    end = begin + sum(map(len, four)) + 3
                    if all(len(part) <= 3 and int(part or "0") <= 255 for part in (part.lstrip("0") for part in four)):
                        add("ip", begin, end)
                    begin = end + 1
            if at >= digits_end:
                run = _DIGITS.match(text, at)
                digits_end = run.end()
                if digits_end - at >= 14:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        add("card", at, digits_end)
        elif kind == "email":
            start = at
            while start > email_end and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at)):
                email_end = m.end()
                add("email", start, email_end)
        elif kind == "phone":
            if (m := _PHONE.match(text, at)) and 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                add("phone", at, m.end())
        elif kind == "iban":
            if (m := _IBAN.match(text, last + 1)) and _iban(m[1].replace(" ", "")):
                add("iban", m.start(1), m.end(1))
        elif m := _LOGIN.match(text, at):
            add("login", m.start(1), m.end(1))
    return sorted(found)


def masked(text: str, spans: list[tuple[int, int, str, int]]) -> str:
    """The text with every span replaced by its kind in brackets; of overlapping spans, the first names the whole stretch."""
    out, end = [], 0
    for start, _, kind, stop in spans:
        if start >= end:
            out += [text[end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def find_personal_data(docs: DataFrame, text: str = "text", masked_text: bool = False) -> DataFrame:
    """The rows of `docs` with a new column of spans, ordered by start, then as `KINDS` lists them.

    Positions count code points; `end` is exclusive. A null text has no spans and stays null. With
    `masked_text`, the text column has every span replaced by its kind. The new column is the last one; it is
    named `spans`, with underscores appended where `docs` has that name already.
    """
    name = free_name(docs, "spans")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = _automaton()
        for batch in (part for whole in batches for part in slices(whole, text)):
            texts = batch.column(text).to_pylist()
            found = [text_spans(t, anchors) if t else [] for t in texts]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            if masked_text:
                columns[text] = pa.array([masked(t, s) if s else t for t, s in zip(texts, found, strict=True)], batch.schema.field(text).type)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            columns[name] = pa.array([[{"kind": k, "start": a, "end": b} for a, _, k, b in spans] for spans in found], kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = docs.withColumn(name, F.lit(None).cast(SPANS)).schema
    return docs.mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of `documents`: counts and digest of the base kinds, and all spans as text."""
    found = find_personal_data(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_report(F.col("spans"), BASE_KINDS))
