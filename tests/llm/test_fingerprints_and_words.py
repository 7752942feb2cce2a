"""Fingerprint groups, lexical search and spelling variants against direct computations."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import Row

from ledgerline.llm import lexical_search, simhash_groups, spelling_variants


def _small(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _small(text))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(fingerprints):
    group = list(range(len(fingerprints)))
    for j, b in enumerate(fingerprints):
        for i, a in enumerate(fingerprints[:j]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_equal_comparing_all_pairs(make_documents, odd_texts):
    source = random.Random(31)
    texts = list(odd_texts)
    for _ in range(25):
        base = [f"w{source.randrange(3000)}" for _ in range(source.choice([5, 40, 400]))]
        for _ in range(source.randint(1, 12)):
            words = list(base)
            for _ in range(source.randint(0, 4)):
                words[source.randrange(len(words))] = f"new{source.randrange(100)}"
            texts.append(" ".join(words))
    want = [brute_fingerprint(t) for t in texts]
    rows = simhash_groups.group_by_fingerprint(make_documents(texts)).collect()
    assert len(rows) == len(texts)
    assert all(r.fingerprint % 2**64 == want[r.doc_id] for r in rows)
    groups = brute_groups(want)
    assert len(set(groups)) < len(set(want))
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(groups))


def test_linked_fingerprints_always_meet_at_an_anchor():
    source = np.random.default_rng(32)
    left = source.integers(-(2**63), 2**63, 3000)
    right = left.copy()
    for row in range(len(right)):
        for bit in source.choice(64, source.integers(0, 5), replace=False):
            right[row] ^= np.int64(np.uint64(1) << np.uint64(bit))
    own, near = simhash_groups.own_anchors(left), simhash_groups.own_anchors(right, 1)
    assert all(set(a[a >= 0]) & set(b) for a, b in zip(own, near, strict=True))
    assert (own >= 0).sum() == 3 * len(left)


def test_fingerprints_of_rows_without_id_and_of_nothing(make_documents):
    documents = make_documents([(None, "a b"), (4, "a b"), (2, "a b"), (2, "a b"), (9, None)]).withColumnRenamed("lang", "fingerprint")
    rows = simhash_groups.group_by_fingerprint(documents).collect()
    assert Counter((r.doc_id, r.component_id) for r in rows) == Counter({(None, None): 1, (4, 2): 1, (2, 2): 2, (9, 9): 1})
    assert simhash_groups.group_by_fingerprint(documents.limit(0)).count() == 0


def brute_search(texts, items):
    bags = {i: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _small(t))) for i, t in texts}
    documents = sum(bool(bag) for bag in bags.values())
    total = sum(bag.total() for bag in bags.values())
    holders = Counter(term for bag in bags.values() for term in bag)
    results = set()
    for item_id, text in items:
        scores = []
        for doc_id, bag in bags.items():
            m = 75 + 25 * bag.total() * documents // max(total, 1)
            score = 0
            for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _small(text)):
                if tf := bag[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                    score += weight * (1_000_000_000 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        results |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1)}
    return results


@pytest.mark.parametrize("block_items", [2_000, 3])
def test_search_equals_scoring_every_document(spark, make_documents, odd_texts, monkeypatch, block_items):
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block_items)
    source = random.Random(33)
    words = [f"Wort{i}" for i in range(40)] + ["çà", "ÉÀ", "the", "The"]
    texts = list(odd_texts) + [" ".join(source.choices(words, k=source.randint(1, 30))) for _ in range(300)]
    texts += ["copied words: wort1, wort2!"] * 50 + [texts[-1]] * 3
    items = [(i, " ".join(source.choices(words, k=source.randint(1, 9)))) for i in range(6)]
    items += [(6, "wort1 WORT1 wort2"), (7, "copied"), (8, None), (9, "unheard of"), (10, "")]
    ids = list(range(len(texts)))
    source.shuffle(ids)
    pairs = list(zip(ids, texts, strict=True))
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = lexical_search.search(make_documents(pairs), table).collect()
    assert {tuple(r) for r in rows} == brute_search(pairs, items) and len(rows) == len({tuple(r) for r in rows})


def test_search_of_empty_tables(spark, make_documents):
    items, none = spark.createDataFrame([("q", "word")], "item_id string, text string"), make_documents(["word"]).limit(0)
    assert lexical_search.search(none, items).count() == 0
    assert lexical_search.search(make_documents(["word"]), items.limit(0)).count() == 0
    assert lexical_search.search(make_documents([(None, "word")]), items).count() == 0


@pytest.fixture
def arrow_pool():
    """Counts Arrow's memory during a test; outlives all that the test allocates."""
    usual = pa.default_memory_pool()
    pool = pa.proxy_memory_pool(usual)
    pa.set_memory_pool(pool)
    yield pool
    pa.set_memory_pool(usual)


def test_scoring_keeps_one_copy_of_a_class_that_many_items_find(arrow_pool):
    items = lexical_search.Items([Row(item_id=i, text=f"common word{i}") for i in range(400)])
    bag = np.ones(401, lexical_search._BAG)
    bag["term"] = np.arange(401)
    lengths = list(range(100, 700))
    columns = [pa.array(lengths), pa.array([bag.tobytes()] * len(lengths), pa.binary()), pa.array(range(len(lengths)))]
    classes = pa.RecordBatch.from_arrays(columns, ["m", "bag", "first_id"])
    score = lexical_search._scores(SimpleNamespace(value=(items, np.full(401, 1_000))))
    found = pa.Table.from_batches(score([classes.slice(0, 300), classes.slice(300)])).to_pylist()
    assert {(row["item"], row["first_id"]) for row in found} == {(item, i) for item in range(400) for i in range(20)}
    assert all(row["m"] == 100 + row["first_id"] and row["bag"] == bag.tobytes() for row in found)
    # 240,000 matches of bags of 3 KB.
    assert arrow_pool.max_memory() < 60_000_000


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def brute_variants(counts):
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = (n, len(near), counts[best] if forms[word] else None)
    for word, (n, near, form_n) in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        yield (word, forms[word], root, n, near, form_n)


def test_variants_equal_comparing_all_words(make_documents, odd_texts):
    source = random.Random(34)
    base = ["".join(source.choices("abcdéß", k=source.choice([5, 6, 9, 14, 63, 64, 65, 90]))) for _ in range(60)]
    words = list(base)
    for word in base * 4:
        place, letter = source.randrange(len(word)), source.choice("abcdéßÀ")
        words.append(source.choice([word[:place] + word[place + 1 :], word[:place] + letter + word[place:], word[:place] + letter + word[place + 1 :]]))
    texts = list(odd_texts) + [", ".join([word.upper() if word.isascii() else word] * source.choice([1, 3, 4, 9, 20, 41])) for word in words]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", _small(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    documents = make_documents(texts).withColumnRenamed("lang", "word")
    rows = spelling_variants.group_variants(spelling_variants.vocabulary(documents)).collect()
    want = set(brute_variants(counts))
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)
    assert any(form for _, form, *_ in want) and any(root not in (word, form) for word, form, root, *_ in want)


def test_variants_of_nothing(make_documents):
    assert spelling_variants.group_variants(spelling_variants.vocabulary(make_documents(["word"]).limit(0))).count() == 0
