"""A keyed state table of which a micro-batch rewrites only the parts it touches.

Rows are dealt into parts by a hash of their key. Each part is kept in two copies: a batch
derives the new rows of a touched part from its current copy and writes them over the other one;
a small results table then notes which copy of each part is current. All other parts stay as they
are. A batch that is run again after a restart starts from the same copies, so nothing is
counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.streaming.results import COPIES, read_results, read_results_before, replace_by_key

#: Parts of a new table. More parts mean less to rewrite for a small batch, and more files.
PARTS = 32
_NOTE = "part int, copy string"


def _rows(spark: SparkSession, path: str, schema: str, current: DataFrame) -> DataFrame:
    """The rows of the given copies; the filter reaches the folders, so no other copy is read."""
    places = [f"{r['part']}{r['copy']}" for r in current.collect()]
    columns = spark.createDataFrame([], schema).columns
    try:
        stored = spark.read.schema(f"{schema}, {_NOTE}").parquet(f"{path}/data")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return stored.where(F.concat(F.col("part").cast("string"), "copy").isin(places)).select(*columns)


def update_parts(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                 merge: Callable[[DataFrame], DataFrame], parts: int = PARTS) -> None:
    """Merge the rows of a micro-batch into the table.

    ``merge`` gets the stored rows of the touched parts together with those of the batch and
    returns the new ones, with the same columns; rows with equal ``keys`` are always among the same
    parts. ``parts`` must stay the same for the life of a table.
    """
    spark = batch.sparkSession
    schema = ", ".join(f"`{name}` {kind}" for name, kind in batch.dtypes)
    part = F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    batch = batch.persist()
    touched = [r[0] for r in batch.select(part).distinct().collect()]
    if touched:
        before = read_results_before(spark, f"{path}/current", batch_id, _NOTE).where(F.col("part").isin(touched))
        first = [r["part"] for r in before.where(F.col("copy") == COPIES[0]).collect()]
        copy = F.when(F.col("part").isin(first), COPIES[1]).otherwise(COPIES[0])
        merged = merge(_rows(spark, path, schema, before).unionByName(batch)).withColumn("part", part).withColumn("copy", copy)
        # Dynamic: only folders that get rows are replaced.
        writer = merged.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("part", "copy").parquet(f"{path}/data")
        note = spark.createDataFrame([(p, COPIES[p in first]) for p in touched], _NOTE)
    else:
        note = spark.createDataFrame([], _NOTE)
    replace_by_key(note, batch_id, f"{path}/current", ["part"])
    batch.unpersist()


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The current rows of the table, none before its first batch."""
    return _rows(spark, path, schema, read_results(spark, f"{path}/current", _NOTE))
