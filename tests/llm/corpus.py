"""Test corpus and DataFrame helpers. All text is synthetic, and malformed samples are intentional."""

import os
import random
import re
from functools import cache
from pathlib import Path

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two Words",
    "  leading, trailing  and   doubled spaces  ",
    "no break   wide　   thin \n next\u0085 \u0085 line \x1c \x1f end",
    "line\r\nline\r\n\r\nline\nline\n\n \n \n",
    "nul \x00 and replacement � and mark ▁ and ﻿",
    "ÄÖÜ İstanbul ß 日本語のテキスト 👩‍👩‍👧 é \U0010ffff",
    "it's they'll I'M 'quoted' 3.14, 1,000; what?! a.b.c",
    "<|endoftext|> a<|endoftext|>. <s> </s> <unk> <0x41>",
    "x" * 5000,
    "same " * 400,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """_text a b bucket component component_id copy count cutoffs digest document fingerprint good
group_salt identity ids item kept length n_words node offset payload piece score sequence_id start step stratum
strength word dotted.name""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ran sel tor vin wes an el is or um".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return (ID, text) rows with edge-case texts, a very long text, a duplicate row and duplicate/null/extreme IDs."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 60_000),
                generate_text(2, 80),
                generate_text(3, 2000),
            ]
        )
    )
    return [
        *rows,
        rows[-2],
        (4, generate_text(4, 30)),
        (None, generate_text(5, 40)),
        (None, None),
        (-(2**63), "a"),
        (2**63 - 1, "z"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (ID, text[, language]) rows, adding a null source, tags and conflicting column names."""
    df = spark.createDataFrame(
        [(*row, None)[:3] for row in rows], "doc_id long, text string, lang string"
    )
    df = df.withColumns(
        {
            "source": F.lit(None).cast("string"),
            "tags": F.create_map(F.lit("k"), F.lit(1)),
        }
    )
    return df.select(
        "*", *[F.lit("clash").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    ).coalesce(num_partitions)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after its upstream work completes."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a lost task, made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def get_vocabulary_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def reference_token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    """Encode the full text with the `tokenizers` library and append the end-of-text token ID 0."""
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def brute_force_components(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each row with the minimum ID in its connected component. `adjacency` must include self-loops."""
    while ((min_ids := np.where(adjacency, ids, ids.max()).min(axis=1)) != ids).any():
        ids = min_ids
    return ids
