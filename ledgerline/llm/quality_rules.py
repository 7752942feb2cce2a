"""Quality rules, applied as a short-circuit cascade.

Each rule says when a text fails. Their order does not change which texts are
kept, only the work: a text is not tried on later rules once one rejects it.
So every rule's running time and share of rejections are measured on a sample,
and the rules are ordered by rejections per second. Statistics that only one
rule needs are part of that rule, so a text rejected before pays nothing for them.

Words are runs of characters other than ASCII white space. A null text has no
words. Everything runs as Spark SQL expressions over whole texts.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """A name and a SQL condition, over ``text`` and its statistics, under which a text fails."""

    name: str
    fails: str


BASE_RULES = [
    Rule("few words", "n_words < 50"),
    Rule("repeated runs of words", "100 * n_repeat_words > 50 * n_words"),
]
RULES = [
    *BASE_RULES,
    Rule("symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated lines", "2 * n_dup_lines > n_lines"),
    Rule("word length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("capitals", r"2 * length(regexp_replace(text, r'[^\p{Lu}]+', '')) > word_chars"),
    Rule("few letters", r"2 * length(regexp_replace(text, r'[^\p{L}]+', '')) < word_chars"),
]


def _words(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))


def _number_of(text: Column, other_than: str) -> Column:
    """Characters left once runs of the others are taken out."""
    return F.length(F.regexp_replace(text, F.lit(f"{other_than}+"), F.lit(""))).cast("long")


def with_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (empty for null), its statistics, and nothing else.

    ``n_repeat_words`` counts the words in any run of three that occurs twice
    or more in the text, its first occurrence included.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", _words(F.col("text")))
    # Each run of three words by its hash and place, sorted so that equal runs meet.
    runs = F.transform(
        "words",
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("run"), i.alias("place")
        ),
    )
    runs = F.sort_array(F.slice(runs, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    texts = texts.withColumn("runs", runs)
    meet = F.zip_with(
        F.slice("runs", F.lit(1), F.greatest(F.size("runs") - 1, F.lit(0))),
        F.slice("runs", F.lit(2), F.greatest(F.size("runs") - 1, F.lit(0))),
        lambda a, b: F.when(a["run"] == b["run"], F.array(a["place"], b["place"])),
    )
    texts = texts.withColumn("places", F.sort_array(F.array_distinct(F.flatten(F.array_compact(meet)))))
    gaps = F.zip_with(
        "places", F.slice("places", F.lit(2), F.size("places")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return texts.withColumn("lines", lines).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _number_of(F.col("text"), r"[^#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
    )


def ordered_by_yield(documents: DataFrame, rules: list[Rule], sample_rows: int = 1_000) -> list[Rule]:
    """The rules by rejections per second, most first, as measured on a sample.

    The statistics that every text gets anyway are stored first, so that a rule
    is charged only with its own work.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    statistics = with_statistics(documents.select("doc_id", "text").limit(sample_rows)).checkpoint()
    gains = {}
    for rule in rules:
        began = time.perf_counter()
        rejected = statistics.agg(F.count_if(F.expr(rule.fails))).first()[0]
        gains[rule] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=gains.get, reverse=True)


def passes(rules: list[Rule]) -> Column:
    """Whether a text passes every rule; later rules are not tried after a rejection."""
    verdict = F.when(F.expr(rules[0].fails), F.lit(False))
    for rule in rules[1:]:
        verdict = verdict.when(F.expr(rule.fails), F.lit(False))
    return verdict.otherwise(F.lit(True))


def judge(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``doc_id``, the statistics, ``base_failed`` and ``kept`` of every row."""
    statistics = with_statistics(documents)
    return statistics.select(
        *[name for name in statistics.columns if name != "text"],
        (~passes(BASE_RULES)).alias("base_failed"),
        passes(ordered_by_yield(documents, rules)).alias("kept"),
    )
