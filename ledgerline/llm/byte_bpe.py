"""Byte-level BPE encoding and decoding with a given list of ranked merges.

A text is cut into words by the tokenizer's split pattern, and each word is
encoded by itself: while two neighbouring pieces form a ranked token, the pair
of the lowest rank is merged. Special tokens are ordinary text.

The merges of common words are folded by Spark's higher-order functions over
byte arrays, once for each distinct word. A common word makes up at least one
part in ``1 / LEAST_SHARE`` of all words, so there are at most that many, and
their ids can be given to every task. Rare words are merged where they occur,
by the same rule. Ids are decoded by joining their tokens' bytes.

A null text is treated as empty and has no ids.
"""

from __future__ import annotations

import base64
import heapq
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAST_SHARE = 1e-6
LONGEST_FOLDED = 32
_BUCKETS = 1 << 16
_UNRANKED = 1 << 60
_MAX_REMEMBERED = 100_000
_ROWS_AT_ONCE = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens and numbers."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@contextmanager
def rank_map(spark: SparkSession, ranks: dict[bytes, int]) -> Iterator[Column]:
    """The ranks as one literal: small maps in an array, found by checksum.

    Spark looks through a map from its start, so one map of all tokens would be
    slow. The literal is a session variable, which expressions can refer to as
    long as the context lasts.
    """
    buckets: list[dict[bytes, int]] = [{} for _ in range(_BUCKETS)]
    for token, rank in ranks.items():
        buckets[zlib.crc32(token) % _BUCKETS][token] = rank
    name, kind = f"ranks_{uuid.uuid4().hex}", "array<map<binary,int>>"
    spark.sql(f"DECLARE VARIABLE {name} {kind}")
    try:
        table = spark.createDataFrame([(buckets,)], f"ranks {kind}")
        spark.sql(f"SET VARIABLE {name} = (SELECT ranks FROM {{table}})", table=table)
        yield F.expr(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Give a value a name inside an expression, so that it is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def folded_ids(word: Column, ranks: Column) -> Column:
    """Ids of a binary word of one byte or more, by folding its merges."""

    def rank(token: Column) -> Column:
        return F.try_element_at(F.get(ranks, (F.crc32(token) % _BUCKETS).cast("int")), token)

    def best_pair(pieces: Column) -> Column:
        pairs = F.zip_with(
            F.slice(pieces, 1, F.size(pieces) - 1), F.slice(pieces, 2, F.size(pieces) - 1), lambda a, b: F.concat(a, b)
        )
        ranked = F.transform(pairs, lambda token: F.struct(rank(token).alias("rank"), token.alias("token")))
        return F.array_min(F.filter(ranked, lambda pair: pair["rank"].isNotNull()))["token"]

    def append(done: Column, piece: Column, token: Column) -> Column:
        joined = F.concat(F.element_at(done, -1), piece)
        return F.when(
            (F.size(done) > 0) & (F.concat(F.try_element_at(done, F.lit(-1)), piece) == token),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)),
        ).otherwise(F.concat(done, F.array(piece)))

    def merge(pieces: Column, _: Column) -> Column:
        none = F.array().cast("array<binary>")
        merged = let(
            best_pair(pieces),
            lambda token: F.when(token.isNull(), pieces).otherwise(
                F.aggregate(pieces, none, lambda done, piece: append(done, piece, token))
            ),
        )
        return F.when(F.size(pieces) < 2, pieces).otherwise(merged)

    letters = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.substring(word, i, F.lit(1)))
    steps = F.sequence(F.lit(1), F.greatest(F.length(word) - 1, F.lit(1)))
    pieces = F.aggregate(steps, letters, merge)
    return F.when(rank(word).isNotNull(), F.array(rank(word))).otherwise(F.transform(pieces, rank))


def common_words(documents: DataFrame, ranks: dict[bytes, int]) -> dict[str, tuple[int, ...]]:
    """Ids of every common word that is not a token itself."""
    words = documents.select(F.explode(F.regexp_extract_all("text", F.lit(SPLIT_PATTERN), F.lit(0))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("count")).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    spelled = F.col("word").cast("binary")
    with rank_map(documents.sparkSession, ranks) as rank_column:
        found = (
            counts.where((F.col("count") >= LEAST_SHARE * total) & (F.length(spelled) <= LONGEST_FOLDED))
            .select("word", folded_ids(spelled, rank_column).alias("ids"))
            .collect()
        )
    return {row.word: tuple(row.ids) for row in found}


def merged_ids(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of one word, by merging the pair of the lowest rank, leftmost first."""
    if (known := ranks.get(word)) is not None:
        return (known,)
    pieces: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    if len(pieces) <= 48:
        found = [ranks.get(a + b, _UNRANKED) for a, b in zip(pieces, pieces[1:])]
        while found and (lowest := min(found)) != _UNRANKED:
            i = found.index(lowest)
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
            del found[i]
            if i:
                found[i - 1] = ranks.get(pieces[i - 1] + pieces[i], _UNRANKED)
            if i < len(found):
                found[i] = ranks.get(pieces[i] + pieces[i + 1], _UNRANKED)
        return tuple(ranks[piece] for piece in pieces)
    # Long words: a heap of pairs over a linked list, so that time stays near linear.
    after = [*range(1, len(pieces)), -1]
    before = [-1, *range(len(pieces) - 1)]
    heap = [(ranks[pair], i, pair) for i in range(len(pieces) - 1) if (pair := pieces[i] + pieces[i + 1]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if pieces[i] is None or j < 0 or pieces[i] + pieces[j] != pair:
            continue
        pieces[i], pieces[j] = pair, None
        after[i] = after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for left in (before[i], i):
            if left >= 0 and after[left] >= 0 and (new := pieces[left] + pieces[after[left]]) in ranks:
                heapq.heappush(heap, (ranks[new], left, new))
    return tuple(ranks[piece] for piece in pieces if piece is not None)


class WordIds(dict):
    """Ids of each word; those beyond the common ones are merged when first met."""

    def __init__(self, common: dict[str, tuple[int, ...]], ranks: dict[bytes, int]) -> None:
        super().__init__(common)
        self.common, self.ranks = common, ranks

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= len(self.common) + _MAX_REMEMBERED:
            self.clear()
            self.update(self.common)
        ids = self[word] = merged_ids(word.encode("utf-8", "replace"), self.ranks)
        return ids


def sliced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few results are held at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast((common_words(documents, ranks), ranks))

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(*shared.value)
        split = regex.compile(SPLIT_PATTERN).findall
        for batch in sliced(batches):
            rows = [
                np.fromiter(chain.from_iterable(map(ids_of.__getitem__, split(text.as_py() or ""))), np.int32)
                for text in batch.column("text")
            ]
            ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, ids array<int>")


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each id, by id."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decoded_texts(batch: pa.RecordBatch, tokens: list[bytes]) -> list[bytes | None]:
    """The bytes of each row's ``ids``."""
    return [b"".join(map(tokens.__getitem__, row.values.to_numpy())) if row.is_valid else None for row in batch.column("ids")]


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``ids`` and the decoded bytes (``decoded``) of every row."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            yield batch.append_column("decoded", pa.array(decoded_texts(batch, shared.value), pa.binary()))

    return encoded.mapInArrow(decoded, f"{_columns(encoded)}, decoded binary")


def _columns(frame: DataFrame) -> str:
    return ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in frame.schema)
