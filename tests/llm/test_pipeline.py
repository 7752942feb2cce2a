"""The corpus pipeline over small tables of invented texts."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe
from ledgerline.llm.queries import tokenizer_ranks

ITEM = "which of the seven rivers of the old kingdom reaches the northern sea before the first snow falls"
COMMON = "river stone market garden letter winter bridge teacher window morning island harbour silver".split()


def made_up_corpus():
    """Prose and junk with labels, and four documents that stages must act on."""
    source = random.Random(3)
    texts, labels = {}, []
    for i in range(300):
        good = i % 3 != 0
        words = [source.choice(COMMON) + source.choice(["", "s", "ed", "ly"]) for _ in range(80)]
        junk = [source.choice(["$$$", "BUY!!", "###", "CLICK", "%%%", "FREE!!"]) for _ in range(80)]
        texts[i] = " ".join(words if good else junk)
        labels.append((i, int(good), 0))
    copied = texts[1]
    texts[1000] = copied
    texts[1001] = f"{texts[2]} {ITEM} {texts[4][:50]}"
    texts[1002] = texts[5][:200] + " write to jane.doe@example.com today " + texts[7][:100]
    return texts, labels


def test_each_stage_acts_on_what_the_one_before_kept(spark, tmp_path):
    texts, labels = made_up_corpus()
    rows = [(i, text, "en", "made up", len(text)) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.where(F.size("ids") != F.col("n_tokens")).count() == 0
    decoded = byte_bpe.decode(result, tokenizer_ranks()).collect()
    kept = {r.doc_id: bytes(r.decoded).decode() for r in decoded}
    clean = {i for i in range(300) if i % 3}
    assert set(kept) == clean | {1002}
    assert "jane.doe" not in kept[1002] and "today" in kept[1002]
    assert all(kept[i] == texts[i] for i in clean)
