"""Suggest the closest packing-list code for each mistyped invoice code.

Candidates share project, lot and vendor (the stem) with the invoice code, so only the remainder (the tail)
can differ. A single stem may cover a large share of all codes, so pairwise comparison within a stem is avoided.
A join on wildcard patterns first finds the closest code within a few edits. Only codes with no match there that
are long enough to allow more edits fall back to a coarser, lossless filter. Candidates are ranked by edit distance.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.codes import clean_code
from quaybook.operators.reshape import record, union_all
from quaybook.operators.scale.hot_keys import (
    join_group_stats,
    find_hot_keys,
    salted_join,
)
from quaybook.session import get_shuffle_partitions
from quaybook.sources.scratch import materialize, materialize_with_metric

# Allow one edit per this many characters of the longer code, i.e. a minimum similarity of 0.9.
CHARACTERS_PER_EDIT = 10

_STEM_TAIL_REGEX = r"\A-?([^-]+-[^-]+-[^-]+)(.*)"
_WILDCARD = "*"

# Maximum tail length for patterns with one, two and three edits. Pattern count grows steeply with length and edits.
_PATTERN_TAIL_LENGTH_LIMITS = (400, 32, 16)


def suggest_codes(invoice_lines: DataFrame, packing_lines: DataFrame) -> DataFrame:
    """Return each single invoice code missing from the packing lines, with its closest qualifying match."""
    known = materialize(
        _split_code(
            packing_lines.select(clean_code("shipment_code").alias("code")).distinct(),
            "code",
        )
    )
    invoice_codes = (
        invoice_lines.select(F.col("shipment_code").alias("invoice_code"))
        .filter(~F.col("invoice_code").contains(","))
        .distinct()
        .withColumn("clean_code", clean_code("invoice_code"))
        .filter(F.col("clean_code") != "")
    )
    unmatched = _split_code(
        invoice_codes.join(known, F.col("clean_code") == F.col("code"), "left_anti"),
        "clean_code",
    )
    # Each edit can also lengthen the candidate by one character.
    unmatched = unmatched.withColumn(
        "edits", F.floor(F.length("clean_code") / (CHARACTERS_PER_EDIT - 1))
    )
    has_stem = F.col("stem") != ""
    unmatched = unmatched.withColumn(
        "reach", F.least("edits", _max_pattern_edits(F.length("tail")))
    )
    needs_fallback = has_stem & (
        (F.col("edits") > F.col("reach")) | ~_has_unambiguous_stem_alignment()
    )
    unmatched, fallback_count = materialize_with_metric(
        unmatched, F.count_if(needs_fallback)
    )

    nearest = _nearest(
        _find_candidates_by_pattern(unmatched.filter(has_stem), known.filter(has_stem))
    )
    if fallback_count:
        nearest = materialize(nearest)
        # The distance of an existing suggestion is an upper bound for the fallback search.
        bounded = unmatched.join(nearest, "invoice_code", "left")
        bounded = bounded.withColumn("edits", F.least("edits", "nearest.distance"))
        fallback_matches = _nearest(
            _find_candidates_by_substring(
                materialize(bounded.filter(needs_fallback)), known
            )
        )
        nearest = (
            union_all(nearest, fallback_matches)
            .groupBy("invoice_code")
            .agg(F.min("nearest").alias("nearest"))
        )
    return unmatched.join(nearest, "invoice_code", "left").select(
        "invoice_code",
        "clean_code",
        "nearest.suggested_code",
        "nearest.distance",
        "nearest.similarity",
    )


def _nearest(candidates: DataFrame) -> DataFrame:
    distance = F.levenshtein("clean_code", "code")
    max_length = F.greatest(F.length("clean_code"), F.length("code"))
    suggestion = record(
        distance=distance, suggested_code="code", similarity=1 - distance / max_length
    )
    return candidates.groupBy("invoice_code").agg(
        F.min(F.when(distance * CHARACTERS_PER_EDIT <= max_length, suggestion)).alias(
            "nearest"
        )
    )


def _split_code(codes: DataFrame, code_col: str) -> DataFrame:
    return codes.withColumns(
        {
            "stem": F.regexp_extract(code_col, _STEM_TAIL_REGEX, 1),
            "tail": F.regexp_extract(code_col, _STEM_TAIL_REGEX, 2),
        }
    )


def _max_pattern_edits(tail_length: Column) -> Column:
    return sum(
        (tail_length <= limit).cast("int") for limit in _PATTERN_TAIL_LENGTH_LIMITS
    )


def _has_unambiguous_stem_alignment() -> Column:
    """Check that the stem cannot align with a shifted copy of itself within the allowed edits.

    An extra leading hyphen then costs exactly one edit, and the tails can be compared directly.
    """
    edits = F.col("edits")
    segments = F.split("stem", "-")
    return (F.length(F.get(segments, 0)) > edits) & (
        F.length(F.get(segments, 1)) >= edits
    )


def _find_candidates_by_pattern(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """Find candidates within `reach` edits by joining on wildcard patterns such as '-02*8'.

    Known tails are indexed by every way of masking a few characters; unmatched tails probe the index with every
    pattern their edits can produce. All codes matching a pattern are reachable by the same edits, so only the
    lowest is kept. Each pattern therefore returns a single code, however many codes share the stem.
    """

    def mask_at(tail: Column, position: Column) -> Column:
        return F.array(
            F.when(
                position <= F.length(tail), F.overlay(tail, F.lit(_WILDCARD), position)
            ).otherwise(tail)
        )

    def edit_at(tail: Column, position: Column) -> Column:
        inserted = F.overlay(tail, F.lit(_WILDCARD), position, 0)
        deleted = F.overlay(tail, F.lit(""), position, 1)
        return F.concat(mask_at(tail, position), F.array(inserted, deleted))

    min_probe_length = F.length("tail") - len(_PATTERN_TAIL_LENGTH_LIMITS)
    max_masks = F.least(
        F.floor(F.length("code") / CHARACTERS_PER_EDIT),
        _max_pattern_edits(min_probe_length),
    )
    probes = _generate_patterns(unmatched, F.col("reach"), edit_at)
    index = (
        _generate_patterns(known, max_masks, mask_at)
        .groupBy("pattern", "stem", F.length("code"))
        .agg(F.min("code").alias("code"))
    )
    # Force a sort-merge join: both sides are many times larger than Spark estimates and must not be broadcast.
    return probes.join(index.hint("merge"), ["pattern", "stem"]).select(
        "invoice_code", "clean_code", "code"
    )


def _generate_patterns(
    codes: DataFrame, max_edits: Column, edit_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Explode each code into every `pattern` produced by applying up to `max_edits` edits to its `tail`.

    Edits are applied from right to left to avoid generating every permutation of the same edits.
    """
    pattern = F.col("pattern")
    position = F.col("place")
    variants = codes.repartition(get_shuffle_partitions(codes.sparkSession))
    variants = variants.withColumns(
        {"pattern": F.col("tail"), "place": F.length("tail") + 1}
    )
    for step in range(len(_PATTERN_TAIL_LENGTH_LIMITS)):
        positions = F.when(max_edits > step, F.sequence(F.lit(1), position)).otherwise(
            F.array(position)
        )
        patterns = F.when(max_edits > step, edit_fn(pattern, position)).otherwise(
            F.array(pattern)
        )
        variants = variants.withColumn("place", F.explode(positions)).withColumn(
            "pattern", F.explode(patterns)
        )
    return variants


def _find_candidates_by_substring(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """Find candidates that the pattern search may miss by joining on shared n-grams.

    By the pigeonhole principle, a tail split into more segments than there are edits keeps one segment intact.
    One extra segment allows for a leading hyphen on either side. Tails too short for two-character segments
    are matched on single characters instead. For codes sharing none of them, edit distance depends only on
    length, so the lowest code of each length is used as a representative.
    """

    def ngrams_at(text: Column, starts: Column) -> Column:
        ngrams = F.array_distinct(
            F.transform(starts, lambda start: F.substring(text, start, "width"))
        )
        return F.filter(ngrams, lambda ngram: F.length(ngram) == F.col("width"))

    def all_ngrams(text: Column) -> Column:
        return ngrams_at(text, F.sequence(F.lit(1), F.length(text) + 1))

    edits = F.col("edits").cast("int")
    tail = F.col("tail")
    code_length = F.length("clean_code")
    tail_body = F.substr(tail, F.lit(2))
    is_short = F.col("width") == 1
    same_prefix = F.col("hyphenated") == F.col("clean_code").startswith("-")
    allowed_edits = F.least(
        edits, F.floor(F.greatest(code_length, "length") / CHARACTERS_PER_EDIT)
    )
    queries = (
        unmatched.withColumn("hyphenated", F.explode(F.lit([True, False])))
        .withColumn(
            "length", F.explode(F.sequence(code_length - edits, code_length + edits))
        )
        .filter(
            (allowed_edits > F.col("reach"))
            | (~same_prefix & ~_has_unambiguous_stem_alignment())
        )
        .withColumn(
            "width",
            F.greatest(F.floor(F.length(tail) / (edits + 2)), F.lit(1)).cast("int"),
        )
    )
    known = known.select(
        "*",
        F.col("code").startswith("-").alias("hyphenated"),
        F.length("code").alias("length"),
    )
    block_keys = ["stem", "hyphenated", "length"]
    min_codes = join_group_stats(
        queries.filter(is_short),
        known.groupBy(*block_keys).agg(F.min("code").alias("code")),
        block_keys,
    )

    # A leading hyphen shifts the alignment, so the end of the invoice code's stem may match a candidate's tail.
    characters = all_ngrams(
        F.when(same_prefix, tail_body).otherwise(
            F.right("clean_code", F.length(tail) + edits + 1)
        )
    )
    segments = ngrams_at(
        tail, F.sequence(F.lit(1), (edits + 1) * F.col("width") + 1, F.col("width"))
    )
    join_key = F.xxhash64(*block_keys, "piece").alias("key")
    probes = queries.withColumn(
        "piece", F.explode(F.when(is_short, characters).otherwise(segments))
    )
    index = join_group_stats(
        known, queries.select(*block_keys, "width").distinct(), block_keys
    )
    index = index.withColumn(
        "piece", F.explode(all_ngrams(F.when(is_short, tail_body).otherwise(tail)))
    )
    probes = probes.select("invoice_code", "clean_code", join_key)
    index = index.select("code", join_key)
    matches = salted_join(
        index,
        probes,
        "key",
        "inner",
        hot_keys=find_hot_keys(index, "key"),
        spread_by="code",
    )
    return union_all(matches, min_codes).select("invoice_code", "clean_code", "code")
