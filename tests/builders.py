"""Build small raw tables for tests from partial rows (missing columns are null)."""

from churnlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from churnlens.sources.tables import RawTables


def table(spark, name, rows):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def raw_tables(spark, **tables):
    return RawTables(**{n: table(spark, n, tables.get(n, [])) for n in RAW_TABLES})
