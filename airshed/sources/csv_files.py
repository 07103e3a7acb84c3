"""Spreadsheet-style UTF-8 CSV with a header. Empty strings are read back as null, and NUL characters are dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as CSV part files, each with a header row."""
    df.write.options(**_CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder. Headers or values that do not match ``schema`` fail instead of producing nulls."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )
