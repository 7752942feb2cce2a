"""Near-duplicate groups, repeated passages and connected components."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from ledgerline.llm.near_duplicates import group_near_duplicates, keep_one_of_each_group
from ledgerline.llm.substring_dedup import WINDOW, find_repeated_passages
from ledgerline.operators.components import connected_components


def _groups(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    source = random.Random(1)
    links = [(i, i + 1) for i in range(0, 300)] + [(1000, i) for i in range(1001, 1200)]
    links += [(source.randint(2000, 2400), source.randint(2000, 2400)) for _ in range(250)] + [(5, 5), (3, 2)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups(links, {n for link in links for n in link if link[0] != link[1]})
    assert found == {n: c for n, c in want.items() if n != c}


def test_components_of_nothing(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _edited(source, words, edits):
    words = list(words)
    for _ in range(edits):
        words[source.randrange(len(words))] = f"new{source.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_comparing_all_pairs(make_documents, odd_texts):
    source = random.Random(2)
    texts = list(odd_texts)
    for size in (2, 3, 40):
        base = [f"w{source.randrange(5000)}" for _ in range(source.choice([60, 150, 300]))]
        texts += [_edited(source, base, source.randint(0, 4)) for _ in range(size)]
    texts += [" ".join(f"w{source.randrange(5000)}" for _ in range(80)) for _ in range(60)]
    sets = [brute_shingles(t) for t in texts]
    pairs = [
        (i, j) for j in range(len(texts)) for i in range(j)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    ]
    want = _groups(pairs, range(len(texts)))
    rows = group_near_duplicates(make_documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (want[r.doc_id] == r.doc_id) for r in rows)


def test_pairs_in_a_crowd_of_half_similar_documents_are_found(make_documents):
    source = random.Random(7)
    template = [f"t{i}" for i in range(260)]
    texts = []
    for i in range(800):
        own = template[:100] + [f"own{i}x{k}" for k in range(36)] + template[100:]
        # The first 100 documents have a partner at about 90 %; all others are about 75 % alike.
        texts += [" ".join(own), _edited(source, own, 3)] if i < 100 else [" ".join(own)]
    rows = group_near_duplicates(make_documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 if i < 200 else i for i in range(len(texts))}


def test_one_document_of_each_group_stays_with_its_columns(make_documents):
    text = " ".join(f"word{i}" for i in range(100))
    documents = make_documents([(7, text), (3, text.upper()), (9, text + " end"), (None, text), (4, None), (5, "")])
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([3, None, 4, 5])


def test_groups_of_an_empty_table(make_documents, spark):
    assert group_near_duplicates(make_documents(["a"]).limit(0)).count() == 0


def brute_removal(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    places = defaultdict(list)
    for d, w in enumerate(words):
        for i in range(len(w) - WINDOW + 1):
            places[tuple(w[i : i + WINDOW])].append((d, i))
    gone = [set() for _ in texts]
    for found in places.values():
        if len(found) > 1:
            for d, i in found:
                gone[d].update(range(i, i + WINDOW))
    return words, gone


def test_repeated_passages_equal_comparing_all_windows(make_documents, odd_texts):
    source = random.Random(6)
    plain = lambda n: [f"w{source.randrange(30)}" for _ in range(n)]
    shared = [plain(34), plain(35), plain(36), plain(90)]
    texts = list(odd_texts)
    for _ in range(60):
        parts = [plain(source.randint(0, 60)), source.choice(shared), plain(source.randint(0, 40)), source.choice(shared)[source.randint(0, 9) :]]
        texts.append(" ".join(w for part in parts for w in part))
    texts += [texts[-1], texts[-1], " ".join(shared[3] + shared[3])]
    words, gone = brute_removal(texts)
    rows = find_repeated_passages(make_documents(texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        w, g = words[r.doc_id], gone[r.doc_id]
        kept = " ".join(x for i, x in enumerate(w) if i not in g)
        assert (r.n_words, r.n_removed) == (len(w), len(g))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert {i for part in r.removed for i in range(part.start, part.end)} == g


def test_repeated_rows_without_ids_are_handled(make_documents):
    text = " ".join(f"v{i}" for i in range(50))
    rows = find_repeated_passages(make_documents([(None, text), (1, text + " more"), (1, text + " more"), (2, "x")])).collect()
    assert sorted((r.n_words, r.n_removed) for r in rows) == [(1, 0), (50, 50), (51, 51), (51, 51)]
