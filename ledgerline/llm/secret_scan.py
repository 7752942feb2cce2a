"""Secret scan: fixed patterns plus two character Markov models.

Three patterns find assignments (``password = ...``), access keys and long
hexadecimal strings. Beyond those, every run of 16 or more key characters is
judged by the log-likelihood ratio of two first-order Markov models, one of
random strings and one of ordinary identifiers; runs that are far likelier
random become spans of kind ``random``.

The models are tables of character pairs, counted over all documents: the strings
that the patterns mark are labelled secret, all others ordinary. Strings drawn
evenly from the alphabets of keys are added to the secret ones, so that a corpus
with few secrets has a model too.

A null text is treated as empty. Texts are scanned whole. Repeated rows are each
scanned, and counted as often as they stand. An empty table gives no rows. Only
``doc_id`` and ``text`` are read, so other columns may have any name.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.spans import SPANS_TYPE

PATTERN_KINDS = ["assign", "access", "hex"]
KINDS = [*PATTERN_KINDS, "random"]

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
_STRINGS_AT_ONCE = 100_000

ALPHABETS = {
    "hexadecimal": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each pattern; too short ones are dropped."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def pair_counts(strings: Iterable[str]) -> np.ndarray:
    """How often each ASCII character follows each other one in the strings, as one row of 128 x 128."""
    codes = np.frombuffer("\n".join(strings).encode("ascii"), np.uint8).astype(np.int64)
    counts = np.bincount(codes[:-1] * 128 + codes[1:], minlength=128 * 128).reshape(128, 128)
    counts[ord("\n")] = counts[:, ord("\n")] = 0
    return counts.ravel()


def transition_logs(counts: np.ndarray, unseen: float = 0.02) -> np.ndarray:
    """Log-probability of each next character given the one before it (128 x 128).

    A fixed share goes to all characters evenly, so that a pair never seen weighs
    the same in a large corpus as in a small one.
    """
    counts = counts.reshape(128, 128)
    seen = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.log((1 - unseen) * seen + unseen / 64)


def random_strings(count: int, seed: int = 5) -> list[str]:
    """Strings drawn evenly from the alphabets in which keys are written."""
    source = random.Random(seed)
    alphabets = list(ALPHABETS.values())
    return ["".join(source.choices(alphabets[i % len(alphabets)], k=source.randint(16, 48))) for i in range(count)]


class RandomnessModel:
    """Log-likelihood ratio of a string under both models.

    A pair that comes again in a string is no new evidence, so each counts once:
    a string that repeats one pattern is not random, however long it is.
    """

    def __init__(self, ordinary: np.ndarray, secret: np.ndarray, threshold: float = 12.0) -> None:
        self.ratios = (transition_logs(secret) - transition_logs(ordinary)).ravel()
        self.threshold = threshold

    def score(self, string: str) -> float:
        codes = np.frombuffer(string.encode("ascii"), np.uint8).astype(np.int64)
        return float(self.ratios[np.unique(codes[:-1] * 128 + codes[1:])].sum())

    def is_secret(self, string: str) -> bool:
        """Likelier random by the threshold, with letters and digits mixed as in keys."""
        return (
            any(c.isdigit() for c in string)
            and any(c.isalpha() for c in string)
            and self.score(string) >= self.threshold
        )


def _pair_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character pairs of one partition's marked and other strings."""
    counts = np.zeros((2, 128 * 128), np.int64)
    ordinary: list[str] = []
    secret: list[str] = []
    for batch in batches:
        for text in batch.column("text"):
            text = text.as_py() or ""
            done = 0
            for _, start, end in sorted(pattern_spans(text), key=lambda span: span[1:]):
                secret += _CANDIDATE.findall(text[start:end])
                ordinary += _IDENTIFIER.findall(text[done:start])
                done = max(done, end)
            ordinary += _IDENTIFIER.findall(text[done:])
            if len(ordinary) > _STRINGS_AT_ONCE:
                counts += pair_counts(ordinary), pair_counts(secret)
                ordinary, secret = [], []
    counts += pair_counts(ordinary), pair_counts(secret)
    kind, pair = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(kind.astype(bool)), pa.array(pair), pa.array(counts[kind, pair])], ["secret", "pair", "times"]
    )


def train(documents: DataFrame) -> RandomnessModel:
    """Count the character pairs of both classes over all documents."""
    pairs = documents.select("text").mapInArrow(_pair_batches, "secret boolean, pair long, times long")
    found = pairs.groupBy("secret", "pair").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros((2, 128 * 128), np.int64)
    counts[found["secret"].to_numpy().astype(int), found["pair"].to_numpy()] = found["times"].to_numpy()
    return RandomnessModel(counts[0], counts[1] + pair_counts(random_strings(4_000)))


def find_secrets(documents: DataFrame, model: RandomnessModel) -> DataFrame:
    """``doc_id`` and ``spans`` (kinds assign, access, hex, random) of every row."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def spans_of(text: str) -> list[dict]:
        found = pattern_spans(text)
        marked = list(found)
        for match in _CANDIDATE.finditer(text):
            start, end = match.span()
            if any(a < end and start < b for _, a, b in marked):
                continue
            if model.is_secret(match[0]):
                found.append(("random", start, end))
        return [{"kind": k, "start": a, "end": b} for k, a, b in found]

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            spans = [spans_of(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, spans_type)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(scanned, f"doc_id {kind}, spans {SPANS_TYPE}")
