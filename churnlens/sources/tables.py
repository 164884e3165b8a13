"""Readers for raw and derived tables.

Raw tables are read with their declared schema, so no type inference pass is
needed and column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, StructType

from churnlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from churnlens.sources.sinks import SCHEMA_FOLDER


def table_path(folder: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` inside ``folder``: ``<folder>/<table>.<fmt>``."""
    return os.path.join(folder, f"{table}.{fmt}")


def _read_csv(spark: SparkSession, path: str | list[str], schema: StructType | None = None,
              line_breaks: bool = True) -> DataFrame:
    """Headed CSV with doubled quotes. If quoted text may hold line breaks, Spark reads each file in one task."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return (
        reader.option("header", True).option("escape", '"').option("multiLine", line_breaks)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )


def _from_text(column: str, dtype: DataType, null_tokens: Sequence[str]) -> Column:
    """A CSV field as ``dtype``; unreadable values are null. Whole numbers may be written like 4.0."""
    text = F.col(column)
    if null_tokens:
        text = F.when(~text.isin(*null_tokens), text)
    if isinstance(dtype, LongType):
        # A cast that fails is slow, so text with a decimal point is never tried as a whole number.
        decimal = text.try_cast("decimal(38,6)").try_cast("bigint")
        return F.when(text.contains("."), decimal).otherwise(F.coalesce(text.try_cast("bigint"), decimal))
    return text.try_cast(dtype)


def read_raw_table(spark: SparkSession, folder: str, table: str, fmt: str = "parquet", text_ids: bool = False,
                   null_tokens: Sequence[str] = (), line_breaks: bool = True,
                   files: Sequence[str] | None = None) -> DataFrame:
    """Read one raw table, or only the given ``files`` of it, with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``. CSV columns are found by their header. Only empty fields are
    null, so the country code ``NA`` survives, unless ``null_tokens`` names further texts. Ids are
    whole numbers; ``text_ids`` keeps those of CSV files as text (``A17``), and Parquet ids
    stored as text always stay text. Without ``line_breaks`` in CSV text, large files are split among tasks.
    """
    paths = [table_path(folder, table, fmt)] if files is None else list(files)
    fields = RAW_SCHEMAS[table].fields
    is_id = {f.name: f.name.endswith("_id") for f in fields}
    if fmt == "parquet":
        df = spark.read.parquet(*paths)
        return df.select(*[
            df[f.name] if is_id[f.name] and df.schema[f.name].dataType == StringType()
            else df[f.name].cast(f.dataType).alias(f.name)
            for f in fields
        ])
    if fmt == "csv":
        return _read_csv(spark, paths, line_breaks=line_breaks).select(*[
            _from_text(f.name, StringType() if text_ids and is_id[f.name] else f.dataType, null_tokens).alias(f.name)
            for f in fields
        ])
    raise ValueError(f"unsupported raw format: {fmt}")


def input_files(spark: SparkSession, folder: str, fmt: str = "parquet",
                tables: Sequence[str] = RAW_TABLES) -> list[tuple[str, int, str]]:
    """(path, size, time of change) of every raw file, so that a file replaced under its old name is noticed."""
    paths = [table_path(folder, name, fmt) for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    return sorted(tuple(r) for r in files.selectExpr("path", "length", "string(modificationTime)").collect())


@dataclass(frozen=True)
class RawTables:
    """The five raw inputs of one refresh."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_tables(spark: SparkSession, folder: str, fmt: str = "parquet", text_ids: bool = False,
                    null_tokens: Sequence[str] = (), line_breaks: bool = True) -> RawTables:
    """Read all five raw tables from ``folder``; the options are those of :func:`read_raw_table`."""
    return RawTables(**{
        name: read_raw_table(spark, folder, name, fmt, text_ids, null_tokens, line_breaks) for name in RAW_TABLES
    })


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`churnlens.sources.sinks.write_table`.

    CSV files don't hold types, so these come from the schema stored beside them; other CSV
    tables, which lack it, are read as text.
    """
    if fmt != "csv":
        return spark.read.format(fmt).load(path)
    try:
        stored = spark.read.text(f"{path}/{SCHEMA_FOLDER}").first()
    except AnalysisException:
        return _read_csv(spark, path)
    return _read_csv(spark, path, StructType.fromJson(json.loads(stored[0])))
