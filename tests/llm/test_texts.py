"""Tokens, secrets, personal data, licenses, URLs and benchmark items.

All credentials, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, decontamination, license_scan, personal_data, queries, secret_scan, spans, url_filter

RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


@pytest.mark.parametrize("file", RANK_FILES)
def test_ids_equal_the_public_library_and_decode_to_the_text(make_documents, odd_texts, file):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    source = random.Random(1)
    texts = odd_texts + ["it's   1234 <|endoftext|>\r\n\t x", "".join(chr(source.choice([32, 65, 233, 0x4E00, 0x1F600])) for _ in range(500))]
    rows = byte_bpe.decode(byte_bpe.encode(make_documents(texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_folded_merges_equal_merging_in_place(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILES[1]))
    source = random.Random(2)
    words = {"".join(source.choices("abcdeéntio ", k=source.randint(1, 20))) for _ in range(300)}
    table = spark.createDataFrame([(w,) for w in words], "word string")
    with byte_bpe.rank_map(spark, ranks) as column:
        rows = table.select("word", byte_bpe.folded_ids(F.col("word").cast("binary"), column).alias("ids")).collect()
    assert all(tuple(r.ids) == byte_bpe.merged_ids(r.word.encode(), ranks) for r in rows)


def test_secret_patterns_and_random_strings(make_documents):
    key = "xK9vQ2mZr7Lp4TtWc8Yb3NdF"
    texts = [
        'API_KEY: "abcd1234"', "password=short", "secret: token: abcdefghij", "AKIA" + "Q7" * 6, "AKIA" + "Q" * 11,
        "é " + "0a" * 16, "0a" * 15 + "0", f"see {key} here", "an_ordinary_identifier_name", None,
    ]
    source = random.Random(6)
    parts = "get set user name file path count value index table read write list item size text line".split()
    ordinary = [" ".join("_".join(source.choices(parts, k=source.randint(1, 4))) for _ in range(60)) for _ in range(60)]
    found = secret_scan.find_secrets(make_documents(texts), secret_scan.train(make_documents(ordinary))).collect()
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found}
    assert got == {
        0: [("assign", 0, 18)], 1: [], 2: [], 3: [("access", 0, 16)], 4: [], 5: [("hex", 2, 34)], 6: [],
        7: [("random", 4, 4 + len(key))], 8: [], 9: [],
    }


def test_personal_data_patterns():
    kinds = lambda text: [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert kinds("a@b@c.com_d@e.org") == [("email", "b@c.com"), ("email", "_d@e.org")]
    assert kinds("1.2.3.4.5 256.1.1.1 " + "9" * 5000 + ".1.1.1") == [("ip", "1.2.3.4")]
    assert kinds("4111 1111-1111 1111, 4111 1111 1111 1112") == [("card", "4111 1111-1111 1111")]
    assert kinds("+1 (415) 555-0100 and +12") == [("phone", "+1 (415) 555-0100")]


def test_emails_equal_the_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    source = random.Random(3)
    for _ in range(3000):
        text = "".join(source.choices("ab.@-_ ", k=source.randint(0, 25)))
        assert [text[a:b] for k, a, b in personal_data.pattern_spans(text) if k == "email"] == [m[0] for m in plain.finditer(text)]


def test_trees_find_what_patterns_miss_and_leave_numbers_alone(make_documents, odd_texts):
    model = personal_data.fitted_model()
    found = lambda text: [(k, text[a:b]) for k, a, b in personal_data.all_spans(text, model)]
    assert ("phone_like", "+1 (269) 555-3296") in found("ring +1 (269) 555-3296 4111111111111111 today")
    assert found("see order 1234567890 of 2024-01-02, page 12") == []
    rows, labels = personal_data.labelled_examples(1000, seed=99)
    scores = model.trees.predict(personal_data.np.array(rows, float)) >= model.threshold
    assert (scores == personal_data.np.array(labels)).mean() > 0.93
    documents = make_documents([*odd_texts, "write to me@example.com now"])
    redacted = {r.doc_id: r.text for r in personal_data.redact(documents).collect()}
    assert redacted == dict(enumerate([*odd_texts, "write to [EMAIL] now"]))


def test_written_spans_are_sorted(spark):
    table = spark.createDataFrame([([("b", 5, 9), ("a", 5, 7), ("a", 12, 20), ("b", 1, 2)],), ([],)], f"spans {spans.SPANS_TYPE}")
    rows = table.select(spans.written(F.col("spans"), ["a", "b"], True), spans.written(F.col("spans"), ["a", "b"], False)).collect()
    assert [tuple(r) for r in rows] == [("a:5:7,a:12:20,b:1:2,b:5:9", "b:1:2,a:5:7,b:5:9,a:12:20"), ("", "")]


def test_license_phrases_and_rules(make_documents, odd_texts):
    texts = [
        *odd_texts, "The MIT-License. mit  license!", "under the GNU Lesser General Public License v3",
        "Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: BSD-3-Clause", "no license at all",
    ]
    rows = {r.doc_id - len(odd_texts): r for r in license_scan.scan(make_documents(texts)).collect()}
    assert len(rows) == len(texts)
    assert (rows[0].n_words, sorted(rows[0].places), rows[0].labels) == (5, [1, 3], ["mit"])
    # A counted phrase keeps its label; the rule for it lies inside the longer name.
    assert rows[1].labels == ["gpl", "lgpl"] and rows[1].phrase_labels == ["gpl"]
    assert rows[2].labels == ["apache"] and rows[2].score >= 0.9
    assert rows[3].labels == ["bsd-3-clause"] and rows[3].score == 1.0
    assert (rows[4].labels, rows[4].score, rows[4].places) == ([], 0.0, [])
    for i, text in enumerate(odd_texts):
        assert rows[i - len(odd_texts)].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))


def test_every_wording_is_found_without_other_words_of_licensing(make_documents):
    texts = {
        "SPDX-License-Identifier: Zlib": ("zlib", 1.0), "Released under the\nGPLv3": ("gpl", 0.9), "the PHP licence": ("php", 0.8),
        "License: Ruby": ("ruby", 0.8), "governed by the MPL": ("mpl", 0.7), "subject to  the AGPL": ("agpl", 0.7),
        "Permission is hereby granted, free of charge": ("permissive-grant", 0.6),
        "Redistribution and use in source\nand binary forms": ("redistribution", 0.6), "now in the public\n domain": ("public-domain", 0.7),
        "All rights reserved.": ("all-rights-reserved", 0.5), "PROPRIETARY AND CONFIDENTIAL": ("proprietary", 0.5),
    }
    rows = {r.doc_id: (r.labels, r.score) for r in license_scan.scan(make_documents(list(texts))).collect()}
    assert [rows[i] for i in range(len(texts))] == [([label], score) for label, score in texts.values()]


def test_every_name_of_a_license_is_found(make_documents):
    texts = {
        "common development and distribution": "cddl", "python software foundation": "python", "PSF": "python",
        "university of illinois": "ncsa", "EPL 2.0": "epl", "expat": "mit", "internet systems consortium": "isc", "ISC": "isc",
        "open data commons open database": "odbl", "CC-BY-NC-SA": "cc-by-nc-sa", "creative commons zero": "cc0",
        "library general public": "lgpl", "3-clause BSD": "bsd-3-clause", "SSLeay": "openssl",
    }
    rows = {r.doc_id: r.labels for r in license_scan.scan(make_documents([f"{name} license" for name in texts])).collect()}
    assert all(label in rows[i] for i, label in enumerate(texts.values()))


def test_keywords_stand_in_every_alternative():
    assert license_scan.keywords("(?:gnu )?(?:lesser|library) general public|lgpl(?: ?v?[23])?") == [" general public", "lgpl"]
    patterns = [name for _, name in license_scan.LICENSES] + [pattern for _, _, pattern in license_scan.UNNAMED]
    assert all(len(word.strip()) > 2 for pattern in patterns for word in license_scan.keywords(pattern))


def test_url_rules_and_verdicts(spark):
    urls = {
        0: ("https://A.Example.org/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("http://example.org", "example.org", "", None, "allow"),
        2: ("x://example.org/en/12#t", "example.org", "/en/12", "example.org/en/1", "block"),
        3: ("http://b.com/fr/?x", "b.com", "/fr/", "com/fr/", "allow"),
        4: ("no scheme", "", "", None, "allow"),
        5: (None, "", "", None, "allow"),
        6: ("http://my-cheap-pills.net/a", "my-cheap-pills.net", "/a", None, "block"),
        7: ("http://cheappills.net/a", "cheappills.net", "/a", None, "block"),
    }
    plain = [(100 + i, f"http://site{'abcdefgh'[i % 8]}.garden-house.net/en/{i}", "") for i in range(60)]
    spam = [(200 + i, f"http://cheap-pills.shop{i % 3}.net/{i}", "") for i in range(20)]
    pages = spark.createDataFrame([(i, u[0], "") for i, u in urls.items()] + plain + spam, "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages).collect()}
    assert {i: rows[i] for i in urls} == {i: u[1:] for i, u in urls.items()}
    assert all(rows[i][3] == ("allow" if i < 200 else "block") for i in rows if i >= 100)


def test_names_are_split_into_their_likeliest_words():
    segmenter = url_filter.Segmenter({"cheap": 50, "pills": 40, "che": 2, "garden": 30})
    assert segmenter.of("cheappills.garden/12") == ["cheap", "pills", "garden", "00"]


def test_long_and_rare_words_of_urls_count(spark):
    long_word = "donaudampfschifffahrtsgesellschaft"
    urls = [f"http://{long_word}.casino.net/{i}" for i in range(9)] + [f"http://garden{i}.net/{i}" for i in range(30)]
    asked = [f"http://{long_word}.net/", "http://garden.net/", f"http://{'q' * 5000}.net/", "http://garden.net/", None]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, u, "x") for u in asked], "page_id long, url string, name string")
    rows = url_filter.judge_urls(pages).where("page_id IS NULL").collect()
    assert sorted((r.host[:9], r.verdict) for r in rows) == [
        ("", "allow"), ("donaudamp", "block"), ("garden.ne", "allow"), ("garden.ne", "allow"), ("qqqqqqqqq", "allow"),
    ]
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def brute_distance(item, text):
    column = list(range(len(item) + 1))
    least = column[-1]
    for letter in text:
        new = [0]
        for i, other in enumerate(item, 1):
            new.append(min(column[i] + 1, new[-1] + 1, column[i - 1] + (other != letter)))
        column, least = new, min(least, new[-1])
    return least


def test_bit_parallel_distance_equals_the_table():
    source = random.Random(4)
    for _ in range(400):
        item, text = ("".join(source.choices("abc", k=source.randint(low, 90))) for low in (1, 0))
        assert decontamination.least_distance(item, text) == brute_distance(item, text)


def test_edited_benchmark_items_are_found(spark, make_documents, odd_texts):
    source = random.Random(5)
    words = ["".join(source.choices("abcdefghij", k=6)) for _ in range(400)]
    items = [" ".join(source.sample(words, 30)) for _ in range(8)]
    other = lambda: " ".join(source.sample(words, 40))
    edited = [item[:50] + "x" + item[52:120] + "yz" + item[120:] for item in items]
    texts = [f"{other()} {item.upper()}! {other()}" for item in items] + [f"{other()}\n{item}" for item in edited] + [other() for _ in range(30)]
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "two words")], "item_id long, text string")
    documents = make_documents(texts + odd_texts)
    rows = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    assert set(rows) == {(i, i % 8) for i in range(16)}
    assert all(rows[i, i] == 0 for i in range(8)) and all(0 < rows[i + 8, i] <= 5 for i in range(8))
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.columns == documents.columns and kept.count() == 30 + len(odd_texts)
    assert decontamination.find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_search_equals_measuring_every_item_in_every_text(spark, make_documents):
    source = random.Random(11)
    letters = "abcde"
    words = ["".join(source.choices(letters, k=source.randint(2, 5))) for _ in range(40)]
    items = [" ".join(source.choices(words, k=source.randint(6, 16))) for _ in range(12)]
    texts = [" ".join(source.choices(words, k=60)) for _ in range(20)]
    for item in items * 3:
        slipped = list(item)
        for _ in range(source.randint(0, 4)):
            slipped[source.randrange(len(slipped))] = source.choice(letters)
        texts.append(" ".join(source.choices(words, k=10)) + " " + "".join(slipped) + " " + source.choice(words))
    expected = {}
    for i, text in enumerate(texts):
        for j, item in enumerate(items):
            distance = decontamination.least_distance(item, decontamination.normalized(text))
            if distance <= len(item) // decontamination.CHARACTERS_PER_EDIT:
                expected[i, j] = distance
    assert 12 <= len(expected) < 12 * len(texts)
    documents = make_documents(texts)
    for kind in ("int", "long", "string", "decimal(10,0)"):
        benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
        benchmark = benchmark.withColumn("item_id", F.col("item_id").cast(kind))
        rows = decontamination.find_benchmark_items(documents, benchmark).collect()
        assert {(r.doc_id, int(r.item_id)): r.distance for r in rows} == expected


def test_leaks_go_without_an_id_and_other_columns_stay(spark):
    item = "the quick brown fox jumps over the lazy dog"
    rows = [(None, item, 1, "a"), (None, "a clean text", 2, "b"), (7, item, 3, "c"), (7, None, 4, "d"), (7, None, 4, "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int, distance string")
    benchmark = spark.createDataFrame([(1, item), (None, "a clean text"), (2, None)], "item_id int, text string")
    kept = decontamination.remove_contaminated(documents, benchmark)
    assert kept.schema == documents.schema
    assert sorted(r.item_id for r in kept.collect()) == [2, 4, 4]
    assert decontamination.remove_contaminated(documents.limit(0), benchmark).count() == 0


def test_short_items_and_items_without_spaces_are_found(spark, make_documents):
    items = ["Who wrote Faust?", "日本で一番高い山は何ですか", "山", "two words", "?!"]
    texts = ["Quiz: who wrote  Faust", "問題、では日本で一番高い山は何ですかと聞く。", "two wordsmiths, forty-two words", "山。", "two words", "who wrote fausto"]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    rows = decontamination.find_benchmark_items(make_documents(texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in rows) == [(0, 0, 0), (1, 1, 0), (2, 3, 0), (3, 2, 0), (4, 3, 0)]


def brute_secrets(text):
    found = []
    for m in re.finditer(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text or "", re.ASCII):
        found += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] if len(m[1]) >= 8 else []
    for rank, kind, pattern, least in ((1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)):
        found += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[0]) >= least]
    return [name for *_, name in sorted(found)]


def test_secret_columns_equal_a_direct_search(spark, odd_texts, tmp_path):
    source = random.Random(51)
    # Made-up credentials in pieces that join, overlap and fall short.
    parts = ["password", "API_KEY", "token", '"', ": ", "=", " ", "é", "AKIA", "Q7" * 8, "ab01" * 5, "ab01" * 9, "Secret", "x.y_z-9", "\n", "ſecret"]
    texts = odd_texts + ["".join(source.choices(parts, k=source.randint(1, 14))) for _ in range(400)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.secrets_in_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = brute_secrets(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(w.startswith(k) for w in want) for k in ("assign", "access", "hex")]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want


def test_a_number_in_many_groups_is_proposed_whole():
    # A made-up phone number.
    text = "call 00 33 6 12 34 56 78 now"
    assert ("number", 5, 24) in set(personal_data.candidates(text))
