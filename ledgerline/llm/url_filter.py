"""URL filter: host rules, then naive Bayes over segmented words.

The longest rule that fits a URL decides it. Where none fits, host and path are
cut into words: names such as ``cheappills`` are split by the likeliest
sequence of known words (unigram Viterbi), with word counts taken from the
separated parts of all URLs. A multinomial naive Bayes model then scores the
words. It learns from all URLs: those whose host holds one of ``UNWANTED`` as a
separate word are its examples to block, the others those to allow.

Word counts, splits and scores are tables with a row for every distinct name, so
each word counts however many there are. A null URL, or one without ``://``, has
an empty host and path and is allowed. Repeated rows each get their verdict, an
empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

#: Host, start of the path, and verdict.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Words that mark a host as spam, advertising or adult content.
UNWANTED = {
    "adult", "ads", "bet", "bets", "casino", "cheap", "loan", "loans", "pills", "poker", "porn", "sex", "spam",
    "track", "viagra", "win", "xxx",
}
_LONGEST_PART = 24
_SHORT = 3
_SALTS = 16
_PARTS = re.compile(r"[a-z]+|[0-9]+")


def parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``struct<rule, verdict>`` of the longest rule for the host or a parent domain, or null."""
    found = F
    for name, start, verdict in sorted(rules, key=lambda r: -len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = found.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
    return found


class Segmenter:
    """Splits names into their likeliest words by unigram frequencies.

    A word is a whole name or a part of it of up to 24 letters. ``total`` is the
    number of all words, by default that of ``counts``.
    """

    def __init__(self, counts: dict[str, int], total: int | None = None) -> None:
        self.total = (sum(counts.values()) if total is None else total) + 1
        self.cost = self._costs(counts)
        self.unknown = math.log(self.total) + 2

    def _costs(self, counts: dict[str, int]) -> dict[str, float]:
        return {word: math.log(self.total / count) for word, count in counts.items()}

    def words(self, name: str, further: dict[str, int] | None = None) -> list[str]:
        """The likeliest words of one name; ``further`` counts words that only it needs."""
        if name.isdigit():
            return ["0" * min(len(name), 9)]
        own = self._costs(further or {})
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - _LONGEST_PART), end)
            options = [(best[start][0] + self._cost(name[start:end], own), start) for start in starts]
            if end == len(name):
                options.append((self._cost(name, own), 0))
            best.append(min(options))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def _cost(self, word: str, own: dict[str, float]) -> float:
        known = own.get(word) or self.cost.get(word)
        return self.unknown * (1 + len(word)) if known is None else known

    def of(self, text: str) -> list[str]:
        return [word for name in _PARTS.findall(text.lower()) for word in self.words(name)]


def _names(text: Column) -> Column:
    """Runs of letters and of digits; of a number only its length is kept, up to 9."""
    found = F.regexp_extract_all(F.lower(text), F.lit(_PARTS.pattern), F.lit(0))
    zeros = F.lit("000000000")
    return F.transform(found, lambda n: F.when(n.rlike("^[0-9]"), F.substring(zeros, F.lit(1), F.length(n))).otherwise(n))


def _join_salted(rows: DataFrame, table: DataFrame, key: str, spread_by: list[str]) -> DataFrame:
    """Join rows with a table of unique keys, the rows of a frequent key spread over tasks."""
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(_SALTS - 1).cast("long")))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(*spread_by), F.lit(_SALTS)))
    return salted.join(table.withColumn("salt", salts), [key, "salt"]).drop("salt")


def split_names(names: DataFrame) -> DataFrame:
    """Adds ``words`` to a table of distinct ``name`` with ``blocked`` and ``allowed`` counts.

    Every name is joined with the counts of those of its parts that are words
    themselves. Words of up to 3 letters, at most 18,278, go to every task instead.
    """
    letters = names.where("name RLIKE '^[a-z]'")
    unwanted = names.sparkSession.createDataFrame([(word, 10) for word in sorted(UNWANTED)], "part string, count long")
    counts = (
        letters.select(F.col("name").alias("part"), (F.col("blocked") + F.col("allowed")).alias("count"))
        .unionByName(unwanted)
        .groupBy("part")
        .agg(F.sum("count").alias("count"))
    )
    total = counts.agg(F.sum("count")).first()[0]
    short = {row.part: row["count"] for row in counts.where(F.length("part") <= _SHORT).collect()}
    # Long names are told apart by a digest, so that their many parts stay small.
    key = F.when(F.length("name") <= 32, F.col("name")).otherwise(F.md5("name")).alias("key")
    stretches = F.transform(
        F.sequence(F.lit(1), F.length("name")), lambda start: F.substring(F.col("name"), start, F.lit(_LONGEST_PART))
    )
    starts = letters.where(F.length("name") > _SHORT).select(key, F.explode(stretches).alias("stretch"))
    starts = starts.where(F.length("stretch") > _SHORT)
    lengths = F.sequence(F.lit(_SHORT + 1), F.length("stretch"))
    parts = starts.select(
        "key", F.explode(F.transform(lengths, lambda n: F.substring(F.col("stretch"), F.lit(1), n))).alias("part")
    ).unionByName(letters.where(F.length("name") > _LONGEST_PART).select(key, F.col("name").alias("part")))
    known = parts.join(counts, "part").groupBy("key").agg(F.collect_set(F.struct("part", "count")).alias("known"))
    prepared = names.withColumn("key", key).join(known, "key", "left").select("name", "blocked", "allowed", "known")

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(short, total)
        for batch in batches:
            pairs = zip(batch.column("name").to_pylist(), batch.column("known").to_pylist(), strict=True)
            words = [
                segmenter.words(name, {one["part"]: one["count"] for one in known or []}) if name else [""]
                for name, known in pairs
            ]
            yield batch.set_column(3, "words", pa.array(words, pa.list_(pa.string())))

    return prepared.mapInArrow(split, "name string, blocked long, allowed long, words array<string>")


def name_scores(urls: DataFrame) -> DataFrame:
    """``name`` and ``score`` (millionths of log-odds for blocking) of every name in ``host`` and ``path``.

    The empty name stands for the URL itself and carries the prior odds.
    """
    ensure_checkpoint_dir(urls.sparkSession)
    unwanted = F.arrays_overlap(
        F.regexp_extract_all("host", F.lit(_PARTS.pattern), F.lit(0)), F.array(*map(F.lit, sorted(UNWANTED)))
    )
    names = F.concat(F.array(F.lit("")), _names(F.concat_ws(" ", "host", "path")))
    by_name = urls.select(unwanted.alias("is_blocked"), F.explode(names).alias("name")).groupBy("name").agg(
        F.count_if("is_blocked").alias("blocked"), F.count_if(~F.col("is_blocked")).alias("allowed")
    )
    split = split_names(by_name).checkpoint()
    words = split.select(F.explode("words").alias("word"), "blocked", "allowed").groupBy("word").agg(
        F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed")
    )
    all_words = words.where("word != ''").agg(
        F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked"), F.coalesce(F.sum("allowed"), F.lit(0)).alias("allowed"),
        F.count("*").alias("distinct"),
    ).first()
    ratio = (F.col("blocked") + 1) / (F.col("allowed") + 1)
    share = (all_words.allowed + all_words.distinct + 1) / (all_words.blocked + all_words.distinct + 1)
    odds = F.log(F.when(F.col("word") == "", ratio).otherwise(ratio * share))
    table = words.select("word", F.round(odds * 1_000_000).cast("long").alias("odds"))
    each = split.select("name", F.explode("words").alias("word"))
    return _join_salted(each, table, "word", ["name"]).groupBy("name").agg(F.sum("odds").alias("score"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row."""
    host, path = parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = urls.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("ruled"))
    needed = F.when(F.col("ruled").isNull(), _names(F.concat_ws(" ", "host", "path"))).otherwise(F.array().cast("array<string>"))
    each = ruled.select("*", F.explode(F.concat(F.array(F.lit("")), needed)).alias("name"))
    # Equal rows meet in one group: their scores add up to one of the same sign.
    scored = _join_salted(each, name_scores(urls), "name", ["page_id", "host", "path"]).groupBy(*ruled.columns).agg(
        F.sum("score").alias("score"), F.count_if(F.col("name") == "").alias("copies")
    )
    is_blocked = (F.col("score") > 0) & (F.concat("host", "path") != "")
    verdict = F.coalesce("ruled", F.when(is_blocked, "block").otherwise("allow")).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    ).drop("copy")
