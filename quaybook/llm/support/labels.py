"""Clean quality labels and prefilter the documents they refer to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One million labels set 6% of the bits. Stored as 64-bit words, the bitmap never exceeds 262,144 rows.
FILTER_BITS = 2**24


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with `good` set to true for `quality` 1 and false for 0.

    Nulls, other values and documents with conflicting labels are dropped.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    bounds = valid_labels.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    return bounds.filter(F.col("lowest") == F.col("highest")).select(
        "doc_id", (F.col("lowest") == 1).alias("good")
    )


def prefilter_labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return all labelled documents, plus some false positives, without shuffling the texts.

    Labelled ids are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast. The false
    positive rate grows with the number of labels, so an exact join must follow.
    """
    bit_index = F.pmod(
        F.xxhash64(F.col("doc_id").cast("string")), F.lit(FILTER_BITS)
    ).cast("int")
    word_index = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = F.broadcast(
        labels.groupBy(word_index.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .alias("bitmap")
    )
    is_set = (word_index == F.col("bitmap.word")) & (
        mask.bitwiseAND(F.col("bitmap.bits")) != 0
    )
    return documents.alias("documents").join(bitmap, is_set, "left_semi")
