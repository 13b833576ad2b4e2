"""CSV reading and writing with lossless round trips."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

# RFC 4180 quoting, in UTF-8 with a header and LF endings. Leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def export_report_csv(report: DataFrame, path: str) -> None:
    """Write a sorted report to the new directory ``path``; reading the files in name order preserves row order.

    Decimals keep their full scale. A null is written as an empty field and an empty string as ``""``.
    """
    # Cast decimals to strings, or the CSV writer would use scientific notation (0E-10) for small, high-scale values.
    decimal_columns = [
        field.name for field in report.schema if isinstance(field.dataType, DecimalType)
    ]
    formatted = report.withColumns(
        {name: report[name].try_cast("string") for name in decimal_columns}
    )
    formatted.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = True
) -> DataFrame:
    """Read CSV as written by :func:`export_report_csv`, failing on a header mismatch or malformed record."""
    # Unquoted empty fields always read as null. Setting nullValue to a sentinel that matches no value
    # stops Spark from reading quoted empty strings as null too.
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=multi_line,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue=uuid4().hex,
    )
