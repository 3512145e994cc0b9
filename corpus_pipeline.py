"""Turn raw documents into packed training sequences: two quality filters, near-duplicate removal, packing.

Each stage takes the previous stage's output and the data directory containing the labels. All but the last
return a subset of their input rows unchanged, preserving any extra columns. An empty input produces an
empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from quaybook.llm import quality_ranker, quality_rules, queries, simhash
from quaybook.sources.output import Output


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rule (e.g. null or empty text) or a calibrated per-language threshold."""
    return quality_rules.filter_by_rules(
        docs, queries.read_table(spark, sf_dir, "labels")
    )


def drop_low_ranked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lowest-scoring documents, up to the quantile of this stage's input that best matches the labels.

    The ranker is trained on the unfiltered documents in `sf_dir`, because the rules leave few negative examples.
    """
    ranker = queries.train_ranker(spark, sf_dir)
    return quality_ranker.filter_by_quality(
        docs, ranker, labels=queries.read_training_labels(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents within a SimHash Hamming distance of 3, keeping the smallest id in each group."""
    return simhash.deduplicate_documents(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into 2,048-token sequences; a null text yields only the end-of-document token."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("quality_rules", drop_rule_failures),
    ("quality_classifier", drop_low_ranked),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet for the next stage to read.

    Args:
        out_dir: Output directory, with one table per stage. Defaults to a new directory in `spark.checkpoint.dir`.
    """
    writer = Output(spark, out_dir, "corpus_pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = writer.write(name, stage(spark, docs, sf_dir))
    return docs
