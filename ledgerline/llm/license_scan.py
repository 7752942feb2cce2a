"""License scan: ordered signature rules behind a keyword prefilter.

Words are runs of ASCII letters and digits and of non-ASCII characters, A-Z
lower-cased. Only texts that hold a phrase of licensing are looked at closely.
There the rules of each license whose name may occur are searched, which gives
intervals; an interval inside another, or equal to one of a rule earlier in the
list, is suppressed. What is left gives the labels, and the surest rule the score.

Rules are made from a list of licenses and a list of wordings. A null text is
treated as empty. Everything runs as Spark SQL expressions over whole texts.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases whose places are counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and name as a pattern over single-spaced lower-case words.
LICENSES = [
    ("agpl", r"(?:gnu )?affero general public|agpl(?: ?v?3)?"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public|lgpl(?: ?v?[23])?"),
    ("gpl", r"(?:gnu )?general public|gnu gpl|gpl(?: ?v?[23])?"),
    ("apache", r"apache(?: software)?(?: 2(?: 0)?)?"),
    ("mit", r"mit|expat"),
    ("bsd-3-clause", r"(?:new|revised|modified|3 clause) bsd|bsd 3 clause"),
    ("bsd-2-clause", r"(?:simplified|freebsd|2 clause) bsd|bsd 2 clause"),
    ("bsd", r"bsd"),
    ("mpl", r"mozilla public|mpl(?: ?2(?: 0)?)?"),
    ("epl", r"eclipse public|epl(?: ?[12](?: 0)?)?"),
    ("eupl", r"european union public|eupl"),
    ("cddl", r"common development and distribution|cddl"),
    ("cpl", r"common public|cpl 1 0"),
    ("isc", r"isc|internet systems consortium"),
    ("zlib", r"zlib(?: libpng)?"),
    ("boost", r"boost software|bsl 1 0"),
    ("artistic", r"artistic(?: 2 0)?"),
    ("python", r"python software foundation|psf"),
    ("php", r"php"),
    ("ruby", r"ruby"),
    ("openssl", r"openssl|ssleay"),
    ("postgresql", r"postgresql"),
    ("unlicense", r"unlicense"),
    ("wtfpl", r"do what the fuck you want to public|wtfpl"),
    ("cc0", r"cc0(?: 1 0)?|creative commons zero"),
    ("cc-by-nc-nd", r"cc by nc nd|creative commons attribution non ?commercial no ?derivatives"),
    ("cc-by-nc-sa", r"cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"cc by nc|creative commons attribution non ?commercial"),
    ("cc-by-nd", r"cc by nd|creative commons attribution no ?derivatives"),
    ("cc-by-sa", r"cc by sa|creative commons attribution share ?alike"),
    ("cc-by", r"cc by|creative commons attribution"),
    ("odbl", r"open (?:data commons open )?database|odbl"),
    ("ofl", r"sil open font|ofl(?: 1 1)?"),
    ("gfdl", r"(?:gnu )?free documentation|gfdl"),
    ("ms-pl", r"microsoft public|ms pl"),
    ("ms-rl", r"microsoft reciprocal|ms rl"),
    ("afl", r"academic free|afl(?: 3 0)?"),
    ("osl", r"open software|osl(?: 3 0)?"),
    ("ncsa", r"university of illinois(?: ncsa)?(?: open source)?|ncsa"),
    ("vim", r"vim"),
]

#: Score and pattern of each wording; {} stands for the license's name.
WORDINGS = [
    (1.0, r"spdx license identifier (?:{})"),
    (0.9, r"(?:licensed|released|distributed|available|provided) under (?:the )?(?:terms of (?:the )?)?(?:{})(?: licen[sc]e)?"),
    (0.8, r"(?:{}) licen[sc]e(?: version [0-9]+(?: [0-9]+)?)?"),
    (0.8, r"licen[sc]e (?:{})"),
    (0.7, r"(?:subject to|covered by|governed by) (?:the )?(?:{})"),
]

#: Wordings that show terms of some kind without naming a license.
UNNAMED = [
    ("permissive-grant", 0.6, r"permission is hereby granted free of charge"),
    ("redistribution", 0.6, r"redistribution and use in source and binary forms"),
    ("public-domain", 0.7, r"(?:in|to|into) the public domain"),
    ("all-rights-reserved", 0.5, r"all rights reserved"),
    ("proprietary", 0.5, r"proprietary and confidential"),
]


def prefilter() -> str:
    """Pattern over raw text of which every match of every rule holds a match.

    It is made of what each wording says besides the license's name.
    """
    said = [before or after for before, _, after in (wording.partition("(?:{})") for _, wording in WORDINGS)]
    said += [pattern for _, _, pattern in UNNAMED]
    return "(?i)" + "|".join(part.strip().replace(" ", _BETWEEN_WORDS) for part in said)


def keywords(pattern: str) -> list[str]:
    """The longest fixed text of each alternative; every match of the pattern holds one of them."""
    while "(" in pattern:
        pattern = re.sub(r"\(\?:[^()]*\)\??", "\0", pattern)
    pattern = re.sub(r".\?", "\0", pattern)
    return [max(alternative.split("\0"), key=len) for alternative in pattern.split("|")]


def rules() -> list[tuple[list[str], list[tuple[int, str, float, str]]]]:
    """Keywords of each name, and its rules as place, label, score and pattern.

    Places count from the most specific rule.
    """
    named = [
        (keywords(name), [
            (i * len(LICENSES) + j, label, score, rf"\b(?:{wording.format(name)})\b")
            for i, (score, wording) in enumerate(WORDINGS)
        ])
        for j, (label, name) in enumerate(LICENSES)
    ]
    return named + [
        (keywords(pattern), [(i, label, score, rf"\b(?:{pattern})\b")])
        for i, (label, score, pattern) in enumerate(UNNAMED, len(WORDINGS) * len(LICENSES))
    ]


def _rule_array() -> Column:
    def rule(place: int, label: str, score: float, pattern: str) -> Column:
        return F.struct(
            F.lit(place).alias("place"), F.lit(label).alias("label"), F.lit(score).alias("score"), F.lit(pattern).alias("pattern")
        )

    return F.array(*[
        F.struct(F.array(*map(F.lit, words)).alias("keywords"), F.array(*[rule(*one) for one in own]).alias("rules"))
        for words, own in rules()
    ])


def _intervals(text: Column, rule: Column) -> Column:
    """Start and end of every match of a rule, from the stretches between matches."""
    parts = F.zip_with(
        F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("length")),
    )
    interval = "struct<start:int,before_end:int,place:int,label:string,score:double>"
    begun = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{interval}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["length"]
        new = F.struct(
            start.alias("start"), (-end).alias("before_end"), rule["place"].alias("place"),
            rule["label"].alias("label"), rule["score"].alias("score"),
        ).cast(interval)
        return F.when(part["length"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(new)).alias("found"))
        )

    return F.aggregate(parts, begun, step)["found"]


def _kept(intervals: Column) -> Column:
    """Labels and highest score of the intervals that lie in no other.

    They come sorted by start, then longest, then earliest rule, so one is
    inside another if it ends no later than any before it.
    """
    begun = F.struct(
        F.lit(0).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score")
    )

    def step(state: Column, one: Column) -> Column:
        return F.when(-one["before_end"] <= state["end"], state).otherwise(
            F.struct(
                (-one["before_end"]).alias("end"),
                F.array_union(state["labels"], F.array(one["label"])).alias("labels"),
                F.greatest(state["score"], one["score"]).alias("score"),
            )
        )

    return F.aggregate(intervals, begun, step)


def scan(documents: DataFrame) -> DataFrame:
    """Labels, score and counted phrases of every row.

    Columns: ``doc_id``, ``n_words``, ``places`` (start word of every counted
    phrase), ``phrase_labels``, ``labels`` and ``score``.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    close = F.when(F.col("text").rlike(prefilter()), F.transform(
        F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)),
        lambda word: F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
    ))
    texts = texts.select("doc_id", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"), close.alias("words"))
    texts = texts.withColumn("line", F.array_join("words", " "))

    def starts(phrase: str) -> Column:
        first, *rest = phrase.split()

        def place(word: Column, i: Column) -> Column:
            here = word == first
            for offset, other in enumerate(rest, 1):
                here = here & (F.get("words", i + offset) == other)
            return F.when(here, i.cast("long"))

        found = F.array_compact(F.transform("words", place))
        return F.when(F.contains("line", F.lit(phrase)), found).otherwise(F.array().cast("array<long>"))

    texts = texts.select("*", *[starts(phrase).alias(label) for phrase, label in PHRASES.items()])
    named = F.filter(_rule_array(), lambda name: F.exists(name["keywords"], lambda word: F.contains(F.col("line"), word)))
    tried = F.flatten(F.transform(named, lambda name: name["rules"]))
    intervals = F.sort_array(F.flatten(F.transform(tried, lambda rule: _intervals(F.col("line"), rule))))
    judged = texts.withColumn("judged", F.when(F.col("line").isNotNull(), _kept(intervals)))
    none = F.array().cast("array<string>")
    phrase_labels = F.array_compact(F.array(*[F.when(F.size(label) > 0, F.lit(label)) for label in PHRASES.values()]))
    return judged.select(
        "doc_id",
        "n_words",
        F.concat(*PHRASES.values()).alias("places"),
        F.sort_array(phrase_labels).alias("phrase_labels"),
        F.sort_array(F.array_union(phrase_labels, F.coalesce("judged.labels", none))).alias("labels"),
        F.greatest(F.coalesce("judged.score", F.lit(0.0)), F.when(F.size(phrase_labels) > 0, 0.8).otherwise(0.0)).alias("score"),
    )
