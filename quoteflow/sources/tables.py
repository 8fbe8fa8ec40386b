"""Readers for the landed tables, always with a declared schema.

A table is named ``<name>.<format>`` inside a tables folder (``<name>.parquet`` by
default); it may be a single file or a folder of part files. Parquet is the native
format; CSV (with a header), JSON lines and ORC landings are read with the same
declared schemas. Batch reads go through ``spark.read`` so filters and column
pruning reach the scan; stream reads go through ``spark.readStream`` in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas


# Timestamps in text landings carry microseconds, like the Parquet tables.
TEXT_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"
# Reader options per landing format; CSV files carry a header row.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"timestampNTZFormat": TEXT_TIMESTAMP},
    "csv": {"header": "true", "timestampNTZFormat": TEXT_TIMESTAMP},
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` in ``tables_dir`` for landing format ``fmt``."""
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def _options(fmt: str) -> dict[str, str]:
    if fmt not in FORMAT_OPTIONS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {sorted(FORMAT_OPTIONS)}")
    return FORMAT_OPTIONS[fmt]


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read.schema(schemas.TABLES[name]).format(fmt).options(**_options(fmt))
    return reader.load(table_path(tables_dir, name, fmt))


def read_instruments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The instrument list."""
    return read_table(spark, tables_dir, "instruments")


def read_daily_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed daily bars."""
    return read_table(spark, tables_dir, "daily_quotes")


def read_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed intraday trades."""
    return read_table(spark, tables_dir, "ticks")


def read_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed report requests."""
    return read_table(spark, tables_dir, "report_requests")


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Open a landed table as a stream of its files, in file order.

    ``path`` is either a folder of files (new files are picked up as they land) or
    one file, which is read through its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).format(fmt).options(**_options(fmt))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.load(path)
    parent, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).load(parent or "/")


def with_file_order(rows: DataFrame) -> DataFrame:
    """Add ``landed``, which orders the rows' files by time, then by name."""
    return rows.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_name").alias("landed"))
