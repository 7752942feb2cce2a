"""Benchmark decontamination: pigeonhole edit matching.

Texts and benchmark items are compared as lower-case words joined by single
spaces. A document is contaminated by an item if some stretch of it differs
from the item by at most one edit in ``CHARACTERS_PER_EDIT`` characters. An
item is cut into one piece more than the edits allowed, so that at least one
piece stands unchanged in any such stretch. Exact hits of pieces are found in
one pass over the text, and the stretch around a hit is measured by the
bit-parallel edit distance.

Items of fewer than ``LEAST_WORDS`` words may be part of ordinary phrases, so
they are only found unchanged and as whole words. In scripts without spaces
every letter counts as a word here. Null texts contain nothing, and items
without an id or without words are not looked for. An empty table on either
side gives no finds. Repeated rows are each searched; columns other than
``doc_id``, ``item_id`` and ``text`` are ignored. The benchmark is taken in
blocks of bounded size, with one pass over the documents for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

CHARACTERS_PER_EDIT = 20
LEAST_WORDS = 5
BLOCK_CHARACTERS = 5_000_000
_WORDS = re.compile(r"\w+")
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uFF66-\uFF9F\U00020000-\U0003FFFF"
_COUNTED = re.compile(rf"[{_UNSPACED}]|[^ {_UNSPACED}]+")


def normalized(text: str | None) -> str:
    return " ".join(_WORDS.findall((text or "").lower()))


def is_short(item: str) -> bool:
    return len(_COUNTED.findall(item)) < LEAST_WORDS


def pieces(item: str) -> list[tuple[int, str]]:
    """Start and text of the pieces: one more than the edits allowed."""
    count = 1 if is_short(item) else len(item) // CHARACTERS_PER_EDIT + 1
    cuts = [len(item) * i // count for i in range(count + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def least_distance(item: str, text: str) -> int:
    """Fewest edits between the item and any stretch of the text.

    Each column of the edit table is held as bits of two whole numbers, which
    Python lets grow with the item.
    """
    places: dict[str, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = every, 0, len(item)
    least = distance
    for letter in text:
        match = places.get(letter, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (~(diagonal | up) & every), up & diagonal
        distance += bool(right & last) - bool(left & last)
        least = min(least, distance)
        right, left = right << 1 & every, left << 1 & every
        up, down = (left | ~(diagonal | right)) & every, right & diagonal
    return least


class ItemFinder:
    """Finds the items of one block in normalized texts."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.items = items
        self.short = {number for number, (_, item) in enumerate(items) if is_short(item)}
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, item) in enumerate(items):
            for start, piece in pieces(item):
                found.setdefault(piece, []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        if found:
            self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The number of each item in the text, with its distance."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        if not len(self.automaton):
            return found
        for end, (length, places) in self.automaton.iter(text):
            for number, start in places:
                item = self.items[number][1]
                edits = len(item) // CHARACTERS_PER_EDIT
                begin = end + 1 - length - start
                if found.get(number) == 0 or (number, begin) in tried:
                    continue
                if number in self.short:
                    if text[begin - 1 : begin] in ("", " ") and text[end + 1 : end + 2] in ("", " "):
                        found[number] = 0
                    continue
                tried.add((number, begin))
                if text.startswith(item, max(begin, 0)):
                    found[number] = 0
                    continue
                distance = least_distance(item, text[max(0, begin - edits) : begin + len(item) + edits])
                if distance <= edits:
                    found[number] = min(distance, found.get(number, distance))
        return found


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normalized(row.text)
        if row.item_id is None or not item:
            continue
        if block and size + len(item) > BLOCK_CHARACTERS:
            yield block
            block, size = [], 0
        block.append((row.item_id, item))
        size += len(item)
    yield block


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``distance`` (edits) of every item found in a document."""
    doc_type, item_type = documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType
    stored_item = benchmark.select("item_id").limit(0).toArrow().schema.field("item_id").type

    def matches(block: list[tuple[object, str]]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value)
            for batch in batches:
                rows, items, distances = [], [], []
                for i, text in enumerate(batch.column("text")):
                    for number, distance in finder.find(normalized(text.as_py())).items():
                        rows.append(i)
                        items.append(finder.items[number][0])
                        distances.append(distance)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int32())), pa.array(items, stored_item), pa.array(distances, pa.int32())],
                    ["doc_id", "item_id", "distance"],
                )

        schema = f"doc_id {doc_type.simpleString()}, item_id {item_type.simpleString()}, distance int"
        return documents.select("doc_id", "text").mapInArrow(found, schema)

    return reduce(DataFrame.union, map(matches, _blocks(benchmark)))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, in which no item was found.

    Each row is judged by its own text, whatever its ``doc_id``. Rows pass
    through one filter per block of the benchmark and are never shuffled.
    """

    def without(kept: DataFrame, block: list[tuple[object, str]]) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(shared.value)
            for batch in batches:
                free = [not finder.find(normalized(text.as_py())) for text in batch.column("text")]
                yield batch.filter(pa.array(free, pa.bool_()))

        return kept.mapInArrow(clean, documents.schema)

    return reduce(without, _blocks(benchmark), documents)
