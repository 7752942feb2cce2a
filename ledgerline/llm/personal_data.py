"""Personal data: candidate spans judged by gradient-boosted trees.

Fixed patterns with checks (octet range, Luhn sum, digit count) mark emails,
IP addresses, payment cards and phone numbers. High-recall generators then
propose further, overlapping spans: every stretch of number groups, and
addresses written with "at" and "dot". Boosted trees judge them from their
format and context, a threshold per kind, calibrated on held-out examples,
selects those to keep, and of overlapping ones the surest stays.

A null text is treated as empty. Texts are scanned whole.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator
from itertools import islice
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.boosting import BoostedTrees
from ledgerline.llm.spans import SPANS_TYPE

PATTERN_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*PATTERN_KINDS, "email_like", "ip_like", "card_like", "phone_like"]

_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBERS = re.compile(r"[+(]?[0-9](?:[\x20().-]{0,3}[0-9])+")
_GROUP = re.compile(r"[+(]*[0-9]+(?:[.-][0-9]+)*\)?")
_SPELLED = re.compile(
    r"[A-Za-z0-9._%+-]{1,64}(?:"
    r"\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{2,63}){1,4}"
    r"|\x20at\x20[A-Za-z0-9-]{1,63}(?:\x20dot\x20[A-Za-z0-9-]{2,63}){1,4})"
)
_CONTEXT = re.compile(r"(?i)phone|mobile|call|tel|fax|card|visa|mail|contact|ip\b|address|server|host")
_AMOUNT = re.compile(r"(?i)[$€£#]|no\.|order|version|page|price|total|isbn|date|year")
_MOST_DIGITS = 19


def passes_luhn(digits: str) -> bool:
    """Whether a number's check digit is right (doubling every second digit from the right)."""
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _octets(text: str) -> bool:
    parts = text.split(".")
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address from the start of the run before its ``@``, never before the last match's end."""
    done = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > done and _LOCAL_END.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = at = domain.end()
        else:
            at += 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each pattern; those that fail its check are dropped."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if _octets(m[0])]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 13 and 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Overlapping spans that may be personal data, as ``(family, start, end)``."""
    if "(at)" in text or "[at]" in text or " dot " in text:
        for match in _SPELLED.finditer(text):
            yield "email", *match.span()
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [m.span() for m in _GROUP.finditer(text, run.start(), run.end())]
        for first in range(len(groups)):
            start, digits = groups[first][0], 0
            for begin, end in islice(groups, first, None):
                digits += len(_digits(text[begin:end]))
                if digits > _MOST_DIGITS:
                    break
                if digits >= 7:
                    yield "number", start, end


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands around it."""
    span = text[start:end]
    digits = _digits(span)
    groups = re.findall(r"[0-9]+", span)
    before, after = text[max(0, start - 24) : start], text[end : end + 2]
    return [
        len(span),
        len(digits),
        len(groups),
        min(map(len, groups), default=0),
        max(map(len, groups), default=0),
        len(groups[-1]) if groups else 0,
        span.startswith("+"),
        "(" in span,
        span.count("-"),
        span.count("."),
        span.count(" "),
        len(groups) == 4 and span.count(".") == 3 and len(digits) + 3 == len(span) and _octets(span),
        13 <= len(digits) <= 19 and passes_luhn(digits),
        "@" in span or "at" in span,
        sum(c.isalpha() for c in span),
        bool(_CONTEXT.search(before)),
        bool(_AMOUNT.search(before)),
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-2:-1].isdigit() and before[-1:] in " .-" or before[-1:] in "+(",
        after[:1] in (".", "-") and after[1:2].isdigit(),
    ]


def labelled_examples(count: int, seed: int = 11) -> tuple[list[list[float]], list[bool]]:
    """Invented spans in invented contexts, half of them personal data.

    The other half are numbers of the same look: dates, prices, versions,
    order numbers and card-like numbers with a wrong check digit.
    """
    source = random.Random(seed)

    def number(length: int) -> str:
        return str(source.randint(1, 9)) + "".join(source.choices("0123456789", k=length - 1))

    def card(right: bool) -> str:
        body = source.choice("3456") + number(source.choice([14, 15, 15, 15, 15]))[:14]
        check = next(d for d in "0123456789" if passes_luhn(body + d))
        digits = body + (check if right else str((int(check) + source.randint(1, 9)) % 10))
        between = source.choice(["", "", " ", "-"])
        return between.join(digits[i : i + 4] for i in range(0, len(digits), 4))

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return source.choice([
            f"+{number(1)} ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{number(2)} {a} {b} {c}",
            f"+{number(2)} {number(2)} {number(4)} {c}", f"+{number(11)}",
        ])

    def mail() -> str:
        name, host = ("".join(source.choices("abcdefghiklmnoprstuvw", k=source.randint(3, 9))) for _ in "ab")
        return source.choice([f"{name}@{host}.com", f"{name}(at){host}.org", f"{name}[at]{host}[dot]net", f"{name} at {host} dot com"])

    def address() -> str:
        return ".".join(str(source.randint(1, 255)) for _ in range(4))

    def other() -> str:
        y, m, d = source.randint(1900, 2099), source.randint(1, 12), source.randint(1, 28)
        return source.choice([
            f"{y}-{m:02}-{d:02}", f"{d:02}.{m:02}.{y}", f"{number(3)}.{number(3)}.{number(3)}", number(source.randint(7, 12)),
            f"{y}-{y + 1}", f"{y} {y + 1}", f"{source.randint(256, 999)}.{number(3)}.{number(2)}.{number(1)}",
            f"{number(2)} {number(3)} {number(3)}", card(False), card(False), f"{number(3)} {number(4)}", f"{number(4)} {number(16)}",
        ])

    rows, labels = [], []
    for i in range(count):
        good = i % 2 == 0
        span = source.choice([phone, phone, mail, address, lambda: card(True)])() if good else other()
        hint = ["call ", "phone: ", "my card ", "mail ", "host "] if good else ["order ", "version ", "$", "page ", "total "]
        before = "words before " + (source.choice(hint) if source.random() < 0.3 else "")
        after = source.choice([" then more", ".", ", and", "\n"])
        if good and source.random() < 0.3:
            # Personal data often stand side by side.
            before, after = source.choice([(before + phone() + " ", after), (before, f" {card(True)} more")])
        text = before + span + after
        rows.append(features(text, len(before), len(before) + len(span)))
        labels.append(good)
        if good and len(groups := [m.span() for m in _GROUP.finditer(span)]) > 1:
            # A part of a number is not the number.
            first, last = source.choice([(0, len(groups) - 2), (1, len(groups) - 1)])
            start, end = len(before) + groups[first][0], len(before) + groups[last][1]
            rows.append(features(text, start, end))
            labels.append(False)
    return rows, labels


class PersonalDataModel:
    """Boosted trees with the lowest score at which each family is precise enough."""

    def __init__(self, examples: int = 4_000, precision: float = 0.98) -> None:
        rows, labels = labelled_examples(examples)
        cut = len(rows) * 3 // 4
        self.trees = BoostedTrees().fit(np.array(rows[:cut], float), np.array(labels[:cut], float))
        held, right = self.trees.predict(np.array(rows[cut:], float)), np.array(labels[cut:])
        steps = [t for t in np.linspace(0.5, 0.99, 50) if (held >= t).any() and right[held >= t].mean() >= precision]
        self.threshold = float(steps[0]) if steps else 0.99

    def select(self, text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
        """Candidates above the threshold; of overlapping ones the surest, then the longest."""
        found = [
            (family, start, end) for family, start, end in candidates(text)
            if not any(a < end and start < b for _, a, b in taken)
        ]
        if not found:
            return []
        scores = self.trees.predict(np.array([features(text, a, b) for _, a, b in found], float))
        chosen: list[tuple[str, int, int]] = []
        for i in sorted(range(len(found)), key=lambda i: (-round(scores[i], 3), found[i][1] - found[i][2], found[i][1])):
            family, start, end = found[i]
            if scores[i] < self.threshold:
                break
            if not any(a < end and start < b for _, a, b in chosen):
                chosen.append((f"{name_of(family, text[start:end])}_like", start, end))
        return chosen


def name_of(family: str, span: str) -> str:
    if family == "email":
        return "email"
    digits = _digits(span)
    if span.count(".") == 3 and len(digits) + 3 == len(span):
        return "ip"
    return "card" if len(digits) >= 13 and passes_luhn(digits) else "phone"


@cache
def fitted_model() -> PersonalDataModel:
    """The model, fitted once; its examples are always the same."""
    return PersonalDataModel()


def all_spans(text: str | None, model: PersonalDataModel) -> list[tuple[str, int, int]]:
    found = pattern_spans(text or "")
    return found + model.select(text or "", found)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: the patterns' and those the trees add."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    model = fitted_model()
    spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"kind": k, "start": a, "end": b} for k, a, b in all_spans(text.as_py(), model)]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, spans_type)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id {kind}, spans {SPANS_TYPE}")


def redacted(text: str | None, model: PersonalDataModel) -> str | None:
    """The text with each marked place replaced by its kind, as in ``[EMAIL]``."""
    if text is None:
        return None
    parts, done = [], 0
    for kind, start, end in sorted(all_spans(text, model), key=lambda s: (s[1], -s[2])):
        if end <= done:
            continue
        parts += [text[done:max(done, start)], f"[{kind.removesuffix('_like').upper()}]" if start >= done else ""]
        done = end
    return "".join(parts) + text[done:]


def redact(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced.

    Null texts stay null.
    """
    model = fitted_model()

    def replaced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = pa.array([redacted(text.as_py(), model) for text in batch.column("text")], pa.string())
            yield batch.set_column(place, "text", texts)

    return documents.mapInArrow(replaced, documents.schema)
