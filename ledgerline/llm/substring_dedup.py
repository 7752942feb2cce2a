"""Removal of passages that stand in the corpus more than once.

A window is ``WINDOW`` consecutive words of one document. A word is removed if
a window that covers it has a word sequence that also starts anywhere else, in
another document or the same one.

The reference here is the corpus itself, which no machine can hold as an
automaton, so repeats are found by counting hashes instead:

1. Every window has an anchor, the run of ``ANCHOR`` words in it with the
   smallest hash. Equal windows have equal anchors, so a window can only repeat
   if its anchor does. Anchors are few and are counted over the whole corpus.
2. Windows with a repeated anchor are counted in turn, which is exact.
3. Documents with repeated windows lose the words these cover.

Texts of the same words are handled as one text with a number of copies. Counts
are combined before they are shuffled, so a passage in a third of all documents
is no large group anywhere. A null text has no words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.hashing import WordHashes, run_hashes
from ledgerline.session import ensure_checkpoint_dir

WINDOW = 35
ANCHOR = 6
_RANGES = "array<struct<start:int,end:int>>"
_RANGES_ARROW = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").split()


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window, by the window's start."""
    smallest, width = run_hashes(words, ANCHOR), 1
    wanted = WINDOW - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest


def _key(joined: bytes) -> int:
    return xxhash.xxh3_64_intdigest(joined) - (1 << 63)


def _text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as one hash, their number and digest, and its anchors.

    An anchor that stands in the text more than once is listed twice.
    """
    hashes = WordHashes()
    for batch in batches:
        keys, counts, digests, anchors = [], [], [], []
        for text in batch.column("text"):
            words = _words(text.as_py())
            joined = b" ".join(words)
            keys.append(_key(joined))
            counts.append(len(words))
            digests.append(hashlib.sha256(joined).digest())
            found = np.empty(0, np.uint64)
            if len(words) >= WINDOW:
                hashed = hashes.of(words)
                found = np.unique(window_anchors(hashed))
                runs = np.sort(run_hashes(hashed, ANCHOR))
                again = np.searchsorted(runs, found, "right") - np.searchsorted(runs, found, "left") > 1
                found = np.concatenate([found, found[again]])
            anchors.append(found.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(counts, pa.int64()),
                pa.array(digests, pa.binary()), pa.array(anchors, pa.list_(pa.int64())),
            ],
            ["doc_id", "words_key", "n_words", "digest", "anchors"],
        )


def _packed_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts by the hash of their words, compressed for the way through the shuffle."""
    codec = pa.Codec("zstd")
    for batch in batches:
        joined = [b" ".join(_words(text.as_py())) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(map(_key, joined), pa.int64()), pa.array(map(len, joined), pa.int64()),
                pa.array([codec.compress(words, asbytes=True) for words in joined], pa.binary()),
            ],
            ["doc_id", "words_key", "size", "packed"],
        )


def _unpacked(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    codec = pa.Codec("zstd")
    for packed, size in zip(batch.column("packed"), batch.column("size"), strict=True):
        yield codec.decompress(packed.as_buffer(), size.as_py(), asbytes=True).split()


def _window_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of each text whose anchor is one of those given."""
    hashes = WordHashes()
    for batch in batches:
        for i, words in enumerate(_unpacked(batch)):
            hashed = hashes.of(words)
            known = batch.column("repeated")[i].values.to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.isin(window_anchors(hashed), known))
            windows = run_hashes(hashed, WINDOW)[starts].view(np.int64)
            key, copies = (np.full(len(starts), batch.column(name)[i].as_py(), np.int64) for name in ("words_key", "copies"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(windows), pa.array(key), pa.array(starts.astype(np.int32)), pa.array(copies)],
                ["window", "words_key", "start", "copies"],
            )


def covered(starts: np.ndarray, n_words: int) -> np.ndarray:
    """Whether each word lies in a window with one of the starts."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def ranges_of(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]])))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _cut_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, ranges, digests = [], [], []
        for words, starts in zip(_unpacked(batch), batch.column("starts"), strict=True):
            mask = covered(starts.values.to_numpy().astype(np.int64), len(words))
            removed.append(int(mask.sum()))
            ranges.append(ranges_of(mask))
            digests.append(hashlib.sha256(b" ".join(w for w, gone in zip(words, mask, strict=True) if not gone)).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("words_key"), pa.array(removed, pa.int64()), pa.array(ranges, _RANGES_ARROW), pa.array(digests, pa.binary())],
            ["words_key", "n_removed", "removed", "kept"],
        )


def find_repeated_passages(documents: DataFrame) -> DataFrame:
    """What to remove from every row.

    Columns: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (ranges of
    words, from 0, the end exclusive) and ``kept_sha256``, the digest of the
    remaining words joined by single spaces.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    rows = documents.mapInArrow(
        _text_batches, f"doc_id {kind}, words_key long, n_words long, digest binary, anchors array<long>"
    ).checkpoint()
    texts = (
        rows.where(f"n_words >= {WINDOW}")
        .groupBy("words_key")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("anchors").alias("anchors"))
        .checkpoint()
    )
    anchors = texts.select("words_key", "copies", F.explode("anchors").alias("anchor"))
    repeated = anchors.groupBy("anchor").agg(F.sum("copies").alias("times")).where("times > 1").select("anchor")
    suspects = (
        anchors.select("words_key", "anchor").join(repeated, "anchor").groupBy("words_key").agg(F.collect_list("anchor").alias("repeated"))
    )
    # Ids may be missing or repeated, so texts are found again by their words;
    # of copies, the one with the smallest id stands for all.
    packed = documents.mapInArrow(_packed_batches, f"doc_id {kind}, words_key long, size long, packed binary")
    suspects = (
        packed.join(texts.select("words_key", "copies", "first_id").join(suspects, "words_key"), "words_key")
        .where("doc_id <=> first_id")
        .select("words_key", "copies", "repeated", "size", "packed")
        .checkpoint()
    )
    windows = suspects.mapInArrow(_window_batches, "window long, words_key long, start int, copies long")
    many = windows.groupBy("window").agg(F.sum("copies").alias("times")).where("times > 1").select("window")
    # A text with copies goes as a whole; only single ones need their places.
    single = suspects.where("copies = 1")
    starts = (
        single.mapInArrow(_window_batches, "window long, words_key long, start int, copies long")
        .select("window", "words_key", "start").join(many, "window")
        .groupBy("words_key").agg(F.collect_list("start").alias("starts"))
    )
    cut = single.select("words_key", "size", "packed").join(starts, "words_key").mapInArrow(
        _cut_batches, f"words_key long, n_removed long, removed {_RANGES}, kept binary"
    )
    changed = cut.unionByName(
        texts.where("copies > 1").select(
            "words_key", F.lit(None).cast("long").alias("n_removed"), F.lit(None).cast(_RANGES).alias("removed"),
            F.unhex(F.sha2(F.lit("").cast("binary"), 256)).alias("kept"),
        )
    )
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"))).cast(_RANGES)
    is_cut = F.col("kept").isNotNull()
    return rows.select("doc_id", "words_key", "n_words", "digest").join(changed, "words_key", "left").select(
        "doc_id",
        "n_words",
        F.when(is_cut, F.coalesce("n_removed", "n_words")).otherwise(F.lit(0)).cast("long").alias("n_removed"),
        F.when(is_cut, F.coalesce("removed", whole)).otherwise(F.array().cast(_RANGES)).alias("removed"),
        F.lower(F.hex(F.coalesce("kept", "digest"))).alias("kept_sha256"),
    )
