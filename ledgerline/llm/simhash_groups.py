"""Groups of documents with close SimHash fingerprints, by anchor-point covering.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of all runs of four words (lower-cased in A-Z, repeats included). Two
fingerprints link if they differ in at most ``MOST_BITS`` bits; linked
documents, directly or through others, form a group.

1. Bits are cut into three parts, so linked fingerprints differ by at most one
   bit in some part. In each part the words of a Hamming code are anchors: every
   value lies within one bit of exactly one of them, its own anchor.
2. Every fingerprint goes to all anchors that a value one bit away can have as
   its own, which are those within the covering radius plus one. So one of two
   linked fingerprints always finds the other at that one's own anchor.
3. Fingerprints are compared per anchor, first with the commonest one that the
   anchor has as its own. That joins crowds of copies by a link each.
4. Then all others that share an anchor are compared, but only across the
   groups found so far, which keeps crowds from being paired within themselves.

Null and empty texts, and texts without words, have fingerprint zero and link
like any other. Rows that repeat an id or a text count once as a link. A row
without an id gets a fingerprint but no group, and links nothing. An empty table
gives no rows. Only ``doc_id`` and ``text`` are read, so other columns may have
any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
HASH_SEED = 42
MOST_BITS = 4
#: First bit and number of bits of each part.
PARTS = ((0, 21), (21, 21), (42, 22))
CODE_BITS = 15
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """Majority of each bit over the hashes of the text's word runs."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    length = min(SHINGLE_WORDS, len(words))
    places = list(zip(starts[: len(words) - length + 1].tolist(), (ends[length - 1 :] - 1).tolist(), strict=True))
    ones = np.zeros(64, np.int64)
    for first in range(0, len(places), _HASHES_AT_ONCE):
        block = places[first : first + _HASHES_AT_ONCE]
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in block), "<u8", len(block))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(places), bitorder="little").view("<i8")[0])


def _nearest_code_words() -> np.ndarray:
    """The Hamming code word within one bit of each value of ``CODE_BITS`` bits.

    The numbers (from 1) of a code word's set bits cancel out; what is left of
    another value's is the number of the bit to turn.
    """
    values = np.arange(1 << CODE_BITS)
    left = np.zeros_like(values)
    for bit in range(CODE_BITS):
        left ^= np.where(values >> bit & 1, bit + 1, 0)
    return values ^ np.where(left > 0, 1 << np.maximum(left - 1, 0), 0)


_CODE_WORDS = _nearest_code_words()


def own_anchors(fingerprints: np.ndarray, changed_bits: int = 0) -> np.ndarray:
    """Anchors of each fingerprint, a row each; unused places of a row are -1.

    With ``changed_bits`` 1, those that it or a value one bit away has as its own.
    """
    found = []
    for number, (first, length) in enumerate(PARTS):
        part = (fingerprints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        changes = np.array([0] + [1 << bit for bit in range(length)] * changed_bits)
        values = part[:, None] ^ changes
        low = values & ((1 << CODE_BITS) - 1)
        anchors = np.sort((number << 22) + (values ^ low) + _CODE_WORDS[low], axis=1)
        anchors[:, 1:][anchors[:, 1:] == anchors[:, :-1]] = -1
        found.append(anchors)
    return np.concatenate(found, axis=1)


def _at_anchors(changed_bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = own_anchors(batch.column("fingerprint").to_numpy(), changed_bits)
            rows, places = np.nonzero(anchors >= 0)
            copied = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [*copied.columns, pa.array(anchors[rows, places].astype(np.int32))], [*batch.schema.names, "anchor"]
            )

    return copies


def at_own_anchors(fingerprints: DataFrame) -> DataFrame:
    """The rows, once for each anchor that covers them."""
    return fingerprints.mapInArrow(_at_anchors(0), _with_anchor(fingerprints))


def at_near_anchors(fingerprints: DataFrame) -> DataFrame:
    """The rows, once for each anchor where a linked fingerprint may have its own."""
    return fingerprints.mapInArrow(_at_anchors(1), _with_anchor(fingerprints))


def _with_anchor(rows: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema) + ", anchor int"


def _fingerprint_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(text.as_py()) for text in batch.column("text")], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], ["doc_id", "fingerprint"])


def fingerprints_of(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a long) of every row."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_fingerprint_batches, f"doc_id {kind}, fingerprint long")


def group_by_fingerprint(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id in the row's group.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = fingerprints_of(documents).checkpoint()
    distinct = (
        rows.where("doc_id IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
        .checkpoint()
    )
    linked = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= MOST_BITS

    commonest = at_own_anchors(distinct).groupBy("anchor").agg(F.max(F.struct("copies", "fingerprint", "first_id")).alias("top"))
    to_commonest = (
        at_near_anchors(distinct.select("fingerprint", "first_id"))
        .join(commonest.select("anchor", F.col("top.fingerprint").alias("other"), F.col("top.first_id").alias("b")), "anchor")
        .where(linked & (F.col("first_id") != F.col("b")))
        .select(F.col("first_id").alias("a"), "b")
    )
    groups = connected_components(to_commonest)

    grouped = _with_group(distinct, groups)
    own = at_own_anchors(grouped).toDF("other", "b", "anchor")
    across = (
        at_near_anchors(grouped)
        .join(own, "anchor")
        .where(linked & (F.col("component_id") != F.col("b")))
        .select(F.col("component_id").alias("a"), "b")
    )
    groups = connected_components(across.union(groups.toDF("a", "b")))
    return (
        rows.join(_with_group(distinct, groups), "fingerprint", "left")
        .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
    )


def _with_group(distinct: DataFrame, groups: DataFrame) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every distinct fingerprint."""
    return distinct.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
