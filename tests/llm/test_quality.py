"""Quality classifier and quality rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import quality_classifier, quality_rules

WORDS = "the cat sat on a mat and then it went to look for some more food near the old house by a river".split()


def _good(source):
    return " ".join(source.choices(WORDS, k=source.randint(20, 120))).capitalize() + "."


def _bad(source):
    return source.choice([
        " ".join(w.upper() + "!!" for w in source.choices(WORDS, k=60)),
        " ".join(w + source.choice(["###", "$$$"]) for w in source.choices(WORDS, k=60)),
        " ".join(w for w in source.choices(WORDS, k=12) for _ in range(6)),
    ])


def test_classifier_separates_held_out_texts(spark, make_documents):
    source = random.Random(3)
    labels = [int(source.random() < 0.7) for _ in range(600)]
    documents = make_documents([_good(source) if label else _bad(source) for label in labels])
    table = spark.createDataFrame([(i, q) for i, q in enumerate(labels) if i % 3] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality_classifier.train(documents, table)
    scores = {r.doc_id: r.score for r in quality_classifier.score(documents, model).collect()}
    held = [i for i in range(600) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == labels[i] for i in held]) > 0.97
    kept = {r.doc_id for r in quality_classifier.keep_good(documents, model, 0.5).collect()}
    assert kept == {i for i, s in scores.items() if s >= 0.5}


def test_classifier_takes_odd_rows_and_missing_labels(spark, make_documents, odd_texts):
    documents = make_documents(odd_texts).withColumnRenamed("lang", "score")
    none = spark.createDataFrame([], "doc_id long, quality int")
    for labels in (none, spark.createDataFrame([(3, 1), (4, 1)], "doc_id long, quality int")):
        rows = quality_classifier.score(documents, quality_classifier.train(documents, labels)).collect()
        assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)


def test_hinge_fit_reaches_the_optimum():
    source = np.random.default_rng(0)
    rows = [np.array([0, 1]) for _ in range(200)]
    values = [source.normal(size=2) for _ in rows]
    signs = np.array([1.0 if v[0] + 0.5 * v[1] + 0.1 > 0 else -1.0 for v in values])
    weights, intercept = quality_classifier.fit_hinge(rows, values, signs, sweeps=300)
    loss = lambda w, b: 0.5 * (w @ w + b * b) + sum(max(0, 1 - s * (v @ w + b)) for v, s in zip(values, signs))
    best = loss(weights[:2], intercept)
    for _ in range(300):
        step = source.normal(size=3) * 0.05
        assert best <= loss(weights[:2] + step[:2], intercept + step[2]) + 1e-3


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = {run for run, n in Counter(runs).items() if n > 1}
    repeated = {i + k for i, run in enumerate(runs) if run in often for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)
    )


def test_statistics_equal_a_direct_count(make_documents, odd_texts):
    source = random.Random(4)
    texts = odd_texts + [" ".join(source.choices("ab#|\n", k=source.randint(0, 90))) for _ in range(80)]
    rows = quality_rules.judge(make_documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute_statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_prose_and_reject_junk(make_documents):
    source = random.Random(5)
    long_words = [f"{a}{b}" for a in WORDS for b in WORDS]
    prose = [" ".join(source.sample(long_words, 200)) for _ in range(20)]
    junk = [" ".join(w.upper() + "!!" for w in p.split()) for p in prose] + [p.replace(" ", "### ") for p in prose]
    rows = quality_rules.judge(make_documents(prose + junk)).collect()
    assert all(r.kept == (r.doc_id < 20) for r in rows)


def test_order_of_rules_follows_yield(make_documents):
    documents = make_documents(["short"] * 50)
    ordered = quality_rules.ordered_by_yield(documents, quality_rules.RULES)
    assert ordered[0].name == "few words" and sorted(r.name for r in ordered) == sorted(r.name for r in quality_rules.RULES)


def test_rejected_texts_do_not_reach_later_rules(make_documents):
    rules = [quality_rules.Rule("short", "n_words < 3"), quality_rules.Rule("broken", "CAST(raise_error(text) AS boolean)")]
    short = quality_rules.with_statistics(make_documents(["a b", "", None]))
    assert [r.kept for r in short.select(quality_rules.passes(rules).alias("kept")).collect()] == [False] * 3
    with pytest.raises(Exception, match="one two three"):
        quality_rules.with_statistics(make_documents(["one two three"])).select(quality_rules.passes(rules)).collect()


def test_rules_on_capitals_and_letters(make_documents):
    words = [f"{a}{b}" for a in "abcdefgh" for b in "ijklmnop"]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(str(1000 + i) for i in range(64)), None]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(make_documents(texts)).collect()}
    assert kept == {0: True, 1: False, 2: False, 3: False}
