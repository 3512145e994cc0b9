"""CSV reader and writer that round-trip data losslessly.

Quoting follows RFC 4180. Null is written as an empty field and an empty string as a pair of quotes,
so no sentinel value has to be reserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Fields may contain line breaks, so files are not splittable. Cap their size, as one task reads each file.
_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write or overwrite a directory of UTF-8 CSV files with headers."""
    writer = rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
    writer.partitionBy(*partition_by).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by `write_csv`, failing on malformed records."""
    # Spark reads any field equal to `nullValue` as null, which by default includes quoted empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
