"""Reader for the raw cell values of worksheets exported as CSV files."""

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_sheets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read all CSV files in `input_dir` into rows of `file_name`, `row_no`, `cells` and `vendor`.

    `file_name` is the file's full path, and `vendor` is the name of its parent directory.
    Each file has its own columns, but Spark's CSV reader requires a single schema and provides no row
    numbers. Each file is therefore parsed by one task; a worksheet has at most about a million rows.
    """

    def parse_csv_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                if rows := list(
                    csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
                ):
                    yield pd.DataFrame(
                        {
                            "file_name": path,
                            "row_no": range(1, len(rows) + 1),
                            "cells": rows,
                        }
                    )

    files = spark.read.format("binaryFile").load(
        input_dir, pathGlobFilter="*.{csv,CSV}", recursiveFileLookup=True
    )
    df = files.select("path", "content").mapInPandas(
        parse_csv_files, "file_name string, row_no int, cells array<string>"
    )
    return df.withColumn("vendor", F.element_at(F.split("file_name", "/"), -2))
