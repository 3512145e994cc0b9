"""Queries that run the LLM operators on a data directory's `documents`, `labels`, `pages` and `embeddings` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.llm import (
    embedding_dedup,
    licenses,
    packing,
    pseudo_likelihood,
    quality_ranker,
    quality_rules,
    sentence_pieces,
    simhash,
    token_files,
    web_archives,
)
from quaybook.sources.output import Output
from quaybook.sources.storage import join

# DuckDB reference query for the output of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *,
        payload_bytes >= 100 AND row_number() OVER same_payload > 1 AS revisits,
        first_value(page_id) OVER same_payload AS first_id
    FROM payloads
    WINDOW same_payload AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, payload_digest,
    CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN first_id END AS refers_to
FROM ranked
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a data directory."""
    return spark.read.parquet(join(folder, f"{name}.parquet"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from quality classifier training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_table(spark, folder, "labels").filter(~is_held_out())


def train_ranker(
    spark: SparkSession, folder: str, max_pairs: int = quality_ranker.MAX_PAIRS
) -> quality_ranker.Ranker:
    """Train a ranker on the data in `folder` to rank documents labelled 1 above those labelled 0."""
    preferences = quality_ranker.preferences_from_labels(
        read_training_labels(spark, folder), max_pairs=max_pairs
    )
    return quality_ranker.fit_ranker(
        read_table(spark, folder, "documents"), preferences, max_pairs=max_pairs
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences, with each notice's position and deviations from the standard text."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_file: str | None = None,
    capacity: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_layout(
        read_table(spark, data_dir, "documents"), tokenizer_file, capacity
    )


def build_packing_layout(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = packing.SEQUENCE_LENGTH,
) -> DataFrame:
    """Chunk documents and pack them into sequences, replacing each chunk's token ids with a checksum."""
    chunks = packing.chunk_documents(
        documents, tokenizer_file=tokenizer_file, capacity=capacity
    )
    return packing.pack_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=capacity
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return sentence_pieces.round_trip(
        read_table(spark, data_dir, "documents"), model_file=model_file
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back and return the page index.

    Files are written to `archives`, which must not already exist, and unreadable byte ranges to `quarantine`.
    """
    writer = Output(spark, out_dir, "archived_pages")
    files = web_archives.write_archives(
        read_table(spark, data_dir, "pages"), writer.path("archives")
    )
    pages, unreadable_ranges = web_archives.index_pages(
        web_archives.read_archives(files)
    )
    writer.write("quarantine", unreadable_ranges)
    return pages


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    max_pairs: int = quality_ranker.MAX_PAIRS,
    quantile: float | None = None,
) -> DataFrame:
    """Score each document's text quality with a ranker trained on the labels outside the holdout set."""
    scores = quality_ranker.classify(
        read_table(spark, data_dir, "documents"),
        train_ranker(spark, data_dir, max_pairs),
        labels=read_training_labels(spark, data_dir) if quantile is None else None,
        quantile=quantile,
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "strength"
    )


def pseudo_likelihood_scores(
    spark: SparkSession, data_dir: str, *, epochs: int = 1
) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model trained on the whole corpus."""
    documents = read_table(spark, data_dir, "documents")
    return pseudo_likelihood.score(
        documents, pseudo_likelihood.train(documents, epochs=epochs)
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.9
) -> DataFrame:
    """Group embeddings by cosine similarity and return each one's near-duplicate count, group and keep flag."""
    return embedding_dedup.group_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=threshold
    )


def rule_verdicts(
    spark: SparkSession,
    data_dir: str,
    *,
    stratum: str = "lang",
    max_false_rejection: float = quality_rules.DEFAULT_RISK.max_false_rejection,
    confidence: float = quality_rules.DEFAULT_RISK.confidence,
) -> DataFrame:
    """Return each document's text counts and quality rule results, with cutoffs calibrated on labels per stratum."""
    results = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "labels"),
        stratum=stratum,
        risk=quality_rules.RiskConfig(max_false_rejection, confidence),
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to random-access files, read them back and return a per-document summary.

    Files are written to `tokens`, which must not already exist.
    """
    tokens_dir = Output(spark, out_dir, "stored_tokens").path("tokens")
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"),
        tokens_dir,
        tokenizer_file=tokenizer_file,
    )
    tokenized_docs = token_files.read_documents(spark, tokens_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.group_documents(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
