"""Groups of words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. A word is a variant of its commonest near word if that one occurs at
least ``TIMES_COMMONER`` times as often; the chain of such forms ends in the
word's root.

Near words are found over a reduced alphabet. Letters are hashed to a few
symbols, and all strings one edit away from each reduced word are looked up
among the reduced words: an edit of a word is the same edit of its reduced form,
or leaves that unchanged. What is found is verified on the words themselves.
Reduced strings are kept as 64-bit sums, from which those of all edits follow at
once. A table of bits of fixed size tells most strings that are no reduced word
before anything is joined.

Null and empty texts have no words, repeated rows count as often as they stand,
and ties between near words go to the smallest in code-point order. An empty
table gives no rows. Only ``doc_id`` and ``text`` are read, so other columns may
have any name.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import known_keys
from ledgerline.llm.hashing import mixed
from ledgerline.session import ensure_checkpoint_dir

LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
TIMES_COMMONER = 2
#: Words of more letters are looked up by their ends, as they have too many edits.
MOST_LETTERS = 64
SYMBOLS = 9
_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
_MOST_COUNTED = 100_000
_WORDS_AT_ONCE = 1_000
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))
_POWERS = np.array([pow(_FACTOR, i, 1 << 64) for i in range(MOST_LETTERS + 2)], np.uint64)


def lower_cased(text: str) -> str:
    """The text with A-Z in lower case and all else as it is."""
    return text.encode("utf-8", "replace").lower().decode()


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text"):
            counts.update(_RUNS.findall(lower_cased(text.as_py() or "")))
            if len(counts) > _MOST_COUNTED:
                yield _table(counts)
                counts.clear()
    yield _table(counts)


def _table(counts: Counter) -> pa.RecordBatch:
    kept = {word: n for word, n in counts.items() if len(word) >= LEAST_LETTERS}
    return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])


def vocabulary(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` (occurrences) of all words long and common enough, lower-cased in A-Z."""
    return (
        documents.select("text")
        .mapInArrow(_word_counts, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(f"n >= {LEAST_OCCURRENCES}")
    )


def reduced_keys(words: list[str], edits: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the reduced words, or with ``edits`` of all strings up to one edit away.

    Returns keys and the place in ``words`` of each; no word has a key twice.
    """
    keys, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    lengths = np.array([len(word) for word in words], np.int64)
    for length in np.unique(lengths).tolist():
        place = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join([words[i] for i in place]).encode("utf-32-le"), "<u4").reshape(-1, length)
        symbols = (letters % SYMBOLS + 1).astype(np.uint64)
        terms = symbols * _POWERS[:length]
        total = terms.sum(axis=1, dtype=np.uint64)[:, None]
        found = total
        if edits:
            before = np.concatenate([np.zeros_like(total), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
            after = total - before
            ways = np.arange(1, SYMBOLS + 1, dtype=np.uint64)
            deleted = before[:, :-1] + after[:, 1:] * _INVERSE
            replaced = (total - terms)[:, :, None] + _POWERS[:length, None] * ways
            inserted = (before + after * _POWERS[1])[:, :, None] + _POWERS[: length + 1, None] * ways
            found = np.concatenate([total, deleted, *(part.reshape(len(place), -1) for part in (replaced, inserted))], axis=1)
            found.sort(axis=1)
        first = np.ones(found.shape, bool)
        first[:, 1:] = found[:, 1:] != found[:, :-1]
        rows, columns = np.nonzero(first)
        keys.append(found[rows, columns])
        places.append(place[rows])
    return mixed(np.concatenate(keys)), np.concatenate(places)


def _keyed(edits: bool, known: Broadcast | None = None) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows once for each key; with ``known`` only for keys whose bit is set."""

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _WORDS_AT_ONCE):
                batch = whole.slice(start, _WORDS_AT_ONCE)
                keys, places = reduced_keys(batch.column("word").to_pylist(), edits)
                if known is not None:
                    kept = known_keys.may_occur(known.value, keys)
                    keys, places = keys[kept], places[kept]
                rows = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    return keyed


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of all pairs one edit apart, in both orders."""
    words = words.select("word", "n", F.length("word").alias("letters"))
    near = F.levenshtein("word", "near", 1) == 1

    short = words.where(f"letters <= {MOST_LETTERS}").select("word", "n")
    by_key = short.mapInArrow(_keyed(edits=False), "word string, n long, key long")
    around = short.mapInArrow(_keyed(edits=True, known=known_keys.table_of(by_key.select("key"))), "word string, n long, key long")
    pairs = around.join(by_key.toDF("near", "near_n", "key"), "key").where(near)

    # One edit leaves the first or the last third of a long word as it is.
    long = words.where(f"letters >= {MOST_LETTERS}")
    end = MOST_LETTERS // 3
    first, last = F.substring("word", 1, end), F.substring("word", -end, end)
    ends = long.select("word", "n", "letters", first.alias("first"), F.posexplode(F.array(first, last)).alias("side", "end"))
    others = ends.toDF("near", "near_n", "near_letters", "near_first", "side", "end")
    long_pairs = ends.join(others, ["side", "end"]).where(
        near & (F.greatest("letters", "near_letters") > MOST_LETTERS) & ((F.col("side") == 0) | (F.col("first") != F.col("near_first")))
    )
    columns = ["word", "n", "near", "near_n"]
    return pairs.select(columns).union(long_pairs.select(columns))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for every row of ``word`` and ``form``.

    Each round doubles the steps that are taken at once.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    steps = forms.toDF("word", "root").checkpoint()
    while True:
        onward = steps.toDF("root", "next")
        further = steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        further = further.checkpoint()
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def group_variants(words: DataFrame) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    ``words`` has distinct ``word`` and their occurrences ``n``. ``form`` and
    ``form_n`` are null for a word that is no variant; ``root`` is then the word.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    best = (
        near_words(words)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    )
    is_variant = -F.col("best.order") >= TIMES_COMMONER * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.near")).alias("form"), F.when(is_variant, -F.col("best.order")).alias("form_n"),
    ).checkpoint()
    ends = roots(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
