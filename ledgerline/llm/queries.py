"""Jobs over the corpus tables of one folder.

Each takes a session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``pages`` and returns one result table.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    byte_bpe,
    decontamination,
    lexical_search,
    license_scan,
    near_duplicates,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash_groups,
    spans,
    substring_dedup,
    url_filter,
)

QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_held_out() -> F.Column:
    """Whether a document's labels are kept from training, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def tokenizer_ranks(folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte-level vocabulary, by default from ``TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def quality_model(spark: SparkSession, tables_dir: str) -> quality_classifier.QualityModel:
    labels = read_table(spark, tables_dir, "labels").where(~is_held_out())
    return quality_classifier.train(read_table(spark, tables_dir, "documents"), labels)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and the decision."""
    scores = quality_classifier.score(read_table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes the quality rules."""
    return quality_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, tables_dir, "documents"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens found in each document."""
    documents = read_table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(documents, secret_scan.train(documents))
    kinds = secret_scan.PATTERN_KINDS
    return found.select(
        "doc_id",
        *[spans.number_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans.written(spans.of_kinds(F.col("spans"), kinds), kinds, by_kind=False), 256).alias("base_sha256"),
        spans.written(F.col("spans"), secret_scan.KINDS, by_kind=False).alias("spans"),
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's word count, words removed as repeated, and digest of the rest."""
    kept = substring_dedup.find_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of their decoded bytes."""
    documents, ranks = read_table(spark, tables_dir, "documents"), tokenizer_ranks()
    tokens = spark.sparkContext.broadcast(byte_bpe.token_bytes(ranks))

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_bpe.sliced(batches):
            ids = [row.values.to_numpy().astype("<u4").tobytes() for row in batch.column("ids")]
            texts = byte_bpe.decoded_texts(batch, tokens.value)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(row) // 4 for row in ids], pa.int64()),
                    pa.array([hashlib.sha256(row).hexdigest() for row in ids]),
                    pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return byte_bpe.encode(documents, ranks).mapInArrow(
        digests, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and its edit distance."""
    return decontamination.find_benchmark_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that each document names, with the places of the commonest phrases."""
    found = license_scan.scan(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emails, addresses, cards and phone numbers found in each document."""
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    kinds = personal_data.PATTERN_KINDS
    return found.select(
        "doc_id",
        *[spans.number_of(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(spans.written(spans.of_kinds(F.col("spans"), kinds), kinds, by_kind=True), 256).alias("base_sha256"),
        spans.written(F.col("spans"), personal_data.KINDS, by_kind=True).alias("spans"),
    )


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of documents with close ones."""
    found = simhash_groups.group_by_fingerprint(read_table(spark, tables_dir, "documents"))
    written = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", written, "component_id")


def documents_for_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest in words to each benchmark item."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
