"""Delimited file exports that round-trip without corrupting values."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tarjetero.sinks.batches import FrameSize

# An explicit lineSep stops the reader from normalising line breaks inside values. Without
# charToEscapeQuoteEscaping, the reader would drop a NUL character adjacent to a quote.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def write_delimited(
    df: DataFrame, path: str, sep: str = ",", file_mib: float | None = 128
) -> None:
    """Write UTF-8 files to a new folder, with a header, quoted values and doubled inner quotes.

    Values may contain line breaks, so the files are not splittable and Spark reads each in one
    task. The DataFrame is therefore measured first to limit each file to about ``file_mib`` MiB
    of data. Pass None to disable the limit.
    """
    rows_per_file = FrameSize.of(df).row_limit(file_mib, sys.maxsize) if file_mib else 0
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path,
        sep=sep,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, sep: str = ","
) -> DataFrame:
    """Read ``write_delimited`` output, failing on malformed records. Empty strings become null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, sep=sep, multiLine=True, mode="FAILFAST"
    )
