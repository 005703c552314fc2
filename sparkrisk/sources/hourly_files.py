"""Read and write hourly rental readings as CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkrisk.schemas import SCHEMAS
from sparkrisk.session import configure

_CSV_OPTIONS = {"header": "true", "dateFormat": "yyyy-MM-dd", "nullValue": ""}


def write_hourly_files(
    readings: DataFrame, path: str, max_rows_per_file: int = 0
) -> None:
    """Append the readings to a CSV directory, writing one file per task by default."""
    readings.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_rows_per_file).mode(
        "append"
    ).csv(path)


def read_hourly_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files with the declared schema. A header that doesn't match the schema raises an error."""
    return (
        configure(spark)
        .read.schema(SCHEMAS["rental_hours"])
        .options(**_CSV_OPTIONS, enforceSchema="false")
        .csv(path)
    )
