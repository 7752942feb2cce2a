"""Ranked lexical search: the best documents for each of a set of query items.

A document's score for an item adds up, over the item's terms, the term's weight
(larger for terms of few documents) times a share that grows with the term's
occurrences in the document and shrinks with the document's length. All is whole
numbers, so that equal documents have equal scores anywhere.

Corpora hold many copies, and documents differ in words that no item asks for.
So documents are reduced to bags: their occurrences of the items' terms. All
documents of one bag and one length class ``m`` have the same scores. Spark hashes
and then compares bags to find these classes; each is scored once, and the best
classes are expanded to their documents by ascending id.

Items are taken in blocks of bounded size, with one pass over the documents for
each. Null texts have no terms and are found by nothing, and an item without terms
finds nothing. Rows that repeat a document or an item are each ranked or answered.
Rows without ``doc_id`` count in the statistics but are not returned; items
without ``item_id`` are left out. Empty tables give no rows. Other columns are not
read, so they may have any name.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

RESULTS = 20
BLOCK_TERMS = 500_000
BLOCK_ITEMS = 2_000
#: Every byte of a term as it is, A-Z as a-z, and the rest of ASCII as spaces.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
_BAG = np.dtype([("term", "<i4"), ("count", "<i4")])
_CLASSES_AT_ONCE = 256
_PLACES_AT_ONCE = 500_000
_PENDING = 100_000
_ROWS_AT_ONCE = 1_000

Batches = Iterable[pa.RecordBatch]


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, lower-cased in A-Z."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


class Items:
    """One block of items, with the terms numbered and the items listed by term."""

    def __init__(self, rows: list[Row]) -> None:
        self.ids = [row.item_id for row in rows]
        self.numbers: dict[bytes, int] = {}
        places = [
            (self.numbers.setdefault(term, len(self.numbers)), item)
            for item, row in enumerate(rows)
            for term in terms_of(row.text)
        ]
        found, times = np.unique(np.array(places, np.int64).reshape(-1, 2), axis=0, return_counts=True)
        self.item, self.times = found[:, 1], times
        self.first = np.searchsorted(found[:, 0], np.arange(len(self.numbers) + 1))


def _blocks(items: DataFrame) -> Iterator[Items]:
    block: list[Row] = []
    size = 0
    for row in items.select("item_id", "text").where("item_id IS NOT NULL").toLocalIterator():
        terms = len(terms_of(row.text))
        if block and (size + terms > BLOCK_TERMS or len(block) == BLOCK_ITEMS):
            yield Items(block)
            block, size = [], 0
        block.append(row)
        size += terms
    yield Items(block)


def _bags(shared: object) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def bags(batches: Batches) -> Iterator[pa.RecordBatch]:
        number = shared.value.numbers.get
        for batch in batches:
            lengths, found = [], []
            for text in batch.column("text"):
                terms = terms_of(text.as_py())
                known = np.array([n for n in map(number, terms) if n is not None], np.int32)
                numbers, counts = np.unique(known, return_counts=True)
                bag = np.empty(len(numbers), _BAG)
                bag["term"], bag["count"] = numbers, counts
                lengths.append(len(terms))
                found.append(bag.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n", "bag"]
            )

    return bags


def _joined(bags: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the bags, and the row of each."""
    rows = [np.frombuffer(bag.as_buffer(), _BAG) for bag in bags]
    return np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(row) for row in rows])


def _holder_counts(terms: int) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    def holders(batches: Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(terms, np.int64)
        for batch in batches:
            if batch.num_rows:
                counts += np.bincount(_joined(batch.column("bag"))[0]["term"], minlength=terms)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "documents"])

    return holders


def _best(rows: pa.Table) -> pa.Table:
    """The first classes of each item: highest score, then smallest id."""
    rows = rows.sort_by([("item", "ascending"), ("score", "descending"), ("first_id", "ascending")])
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < RESULTS))


def _slices(costs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of classes that are scored together: few classes, with few places in the items."""
    part = np.cumsum(costs) // _PLACES_AT_ONCE
    start = 0
    for end in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(costs)]:
        while start < end:
            yield start, min(end, start + _CLASSES_AT_ONCE)
            start = min(end, start + _CLASSES_AT_ONCE)


def _scores(shared: object) -> Callable[[Batches], Iterator[pa.RecordBatch]]:
    """The best classes of one partition for every item.

    A class may be among the best of many items, so its bag is kept once and
    the items' lists refer to it by its place.
    """

    def scored(batches: Batches) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        number_of_items = len(items.ids)
        least = np.ones(number_of_items, np.int64)
        best: pa.Table | None = None
        classes: pa.Table | None = None
        for whole in batches:
            if not whole.num_rows:
                continue
            before = len(classes) if classes else 0
            added = pa.Table.from_batches([whole])
            classes = pa.concat_tables([classes, added]) if classes else added
            entries, row = _joined(whole.column("bag"))
            held = (items.first[1:] - items.first[:-1])[entries["term"]]
            ends = np.searchsorted(row, np.arange(whole.num_rows + 1))
            for start, end in _slices(np.bincount(row, held, whole.num_rows).astype(np.int64)):
                here = slice(ends[start], ends[end])
                term, count = entries["term"][here], entries["count"][here].astype(np.int64)
                length = whole.column("m").to_numpy()[row[here]]
                value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length))
                # Every entry counts for all items that hold its term.
                holders = held[here]
                entry = np.repeat(np.arange(len(term)), holders)
                place = np.arange(len(entry)) - np.repeat(np.cumsum(holders) - holders, holders) + items.first[term][entry]
                scores = np.zeros((end - start, number_of_items), np.int64)
                np.add.at(scores, (row[here][entry] - start, items.item[place]), value[entry] * items.times[place])
                at, item = np.nonzero(scores >= least)
                found = pa.table({
                    "item": pa.array(item.astype(np.int32)),
                    "score": pa.array(scores[at, item]),
                    "first_id": whole.column("first_id").take(pa.array(at + start)),
                    "class": pa.array(at + start + before),
                })
                best = found if best is None else pa.concat_tables([best, found])
                if len(best) > _PENDING or start == 0:
                    best = _best(best)
                    items_full, size = np.unique(best["item"].to_numpy(), return_counts=True)
                    last = np.cumsum(size) - 1
                    full = size == RESULTS
                    least[items_full[full]] = best["score"].to_numpy()[last[full]]
            best = _best(best)
            used, place = np.unique(best["class"].to_numpy(), return_inverse=True)
            classes = classes.take(pa.array(used)).combine_chunks()
            best = best.set_column(3, "class", pa.array(place))
        for start in range(0, len(best) if best else 0, _ROWS_AT_ONCE):
            part = best.slice(start, _ROWS_AT_ONCE).combine_chunks()
            rows = classes.take(part["class"])
            whole = pa.table([part["item"], part["score"], part["first_id"], rows["m"], rows["bag"]], ["item", "score", "first_id", "m", "bag"])
            yield from whole.combine_chunks().to_batches()

    return scored


def _search(documents: DataFrame, items: Items, item_type: str) -> DataFrame:
    spark, id_type = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    share = spark.sparkContext.broadcast
    bags = (
        documents.select("doc_id", "text")
        .mapInArrow(_bags(share(items)), f"doc_id {id_type}, n long, bag binary")
        .checkpoint()
    )
    totals = bags.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = np.zeros(len(items.numbers), np.int64)
    counted = bags.mapInArrow(_holder_counts(len(items.numbers)), "term long, documents long")
    counted = counted.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    holders[counted["term"].to_numpy()] = counted["documents"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)

    length_class = F.expr(f"75 + (25 * n * {totals.documents}L) div {max(totals.terms, 1)}L")
    known = bags.where("doc_id IS NOT NULL AND length(bag) > 0").select("doc_id", "bag", length_class.alias("m"))
    in_item = Window.partitionBy("item").orderBy(F.desc("score"), "first_id")
    classes = (
        known.groupBy("m", "bag")
        .agg(F.min("doc_id").alias("first_id"))
        .mapInArrow(_scores(share((items, weights))), f"item int, score long, first_id {id_type}, m long, bag binary")
        .withColumn("place", F.row_number().over(in_item))
        .where(f"place <= {RESULTS}")
        .withColumn("hash", F.xxhash64("m", "bag"))
        .select("item", "score", "hash", "m", "bag")
        .checkpoint()
    )
    # At most RESULTS classes for each item of a bounded block.
    chosen = F.broadcast(classes.select("hash").distinct())
    in_class = Window.partitionBy("hash", "m", "bag").orderBy("doc_id")
    members = (
        known.withColumn("hash", F.xxhash64("m", "bag"))
        .join(chosen, "hash", "left_semi")
        .withColumn("place", F.row_number().over(in_class))
        .where(f"place <= {RESULTS}")
        .drop("place")
    )
    ids = spark.createDataFrame(list(enumerate(items.ids)), f"item int, item_id {item_type}")
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return (
        classes.join(members, ["hash", "m", "bag"])
        .withColumn("rank", F.row_number().over(ranked))
        .where(f"rank <= {RESULTS}")
        .join(ids, "item")
        .select("item_id", "rank", "doc_id", "score")
    )


def search(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's best documents."""
    ensure_checkpoint_dir(documents.sparkSession)
    item_type = items.schema["item_id"].dataType.simpleString()
    return reduce(DataFrame.union, [_search(documents, block, item_type) for block in _blocks(items)])
