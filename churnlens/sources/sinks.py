"""Writers for cleaned tables, the master and reports.

Writes go through Spark's output committer, so a table folder either holds a
complete result with a ``_SUCCESS`` marker or is replaced on the next write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

# Holds the schema of a CSV table, inside its folder; Spark skips names with a leading underscore.
SCHEMA_FOLDER = "_schema"
# Text may hold line breaks, so a CSV file is read by one task; large tables get many files.
CSV_ROWS_PER_FILE = 500_000


def write_table(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = False) -> None:
    """Replace the table at ``path`` with ``df``.

    ``single_file`` coalesces to one output file; use it only for reports,
    whose size does not grow with the input. CSV tables get a new file every ``CSV_ROWS_PER_FILE`` rows.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        # Keep text exactly as it is: the CSV writer strips outer white space by default.
        writer = (writer.option("header", True).option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
                  .option("maxRecordsPerFile", CSV_ROWS_PER_FILE))
    writer.format(fmt).save(path)
    if fmt == "csv":
        df.sparkSession.createDataFrame([(df.schema.json(),)], "value string").coalesce(1).write.text(
            f"{path}/{SCHEMA_FOLDER}"
        )


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when a complete table can be read at ``path``."""
    try:
        _ = spark.read.format(fmt).load(path).schema
    except AnalysisException:
        return False
    return True
