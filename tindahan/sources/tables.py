"""Typed reads of the stored tables.

A read compares the schema of all part files with the declared one and fails
on a missing or mistyped column instead of quietly yielding nulls; a failed
read must never turn into a dashboard of zeros.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tindahan import schemas


#: Name of a part file that Spark wrote; all files of one write carry the same id and have the same columns.
PART_FILE = re.compile(r"(.*/)?part-\d+-([0-9a-f-]{36})[^/]*$")
#: Footers read at a time.
FOOTERS_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    if isinstance(dtype, T.TimestampNTZType):
        return T.TimestampType()
    return dtype


def one_file_per_write(files: list[str]) -> list[str]:
    """A file of each write that left some of ``files``; a file whose write is unknown stands for itself."""
    found = {}
    for file in sorted(files):
        part = PART_FILE.match(file)
        found.setdefault((part[1], part[2]) if part else file, file)
    return list(found.values())


def _problems(found: T.StructType, schema: T.StructType) -> list[str]:
    types = {f.name: f.dataType for f in found.fields}
    return [
        f"missing column {f.name}" if f.name not in types
        else f"column {f.name} is {types[f.name].simpleString()}, expected {f.dataType.simpleString()}"
        for f in schema.fields
        if f.name not in types or _strip_nullability(types[f.name]) != _strip_nullability(f.dataType)
    ]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """Read Parquet at ``path`` as ``schema``, failing if any part file lacks a column or has it with another type.

    Only footers are read for the check, one for each write that the table
    consists of; the scan itself uses the declared columns, so column pruning
    and filter pushdown work as usual.
    """
    stored = spark.read.parquet(path)
    files = one_file_per_write([unquote(file) for file in stored.inputFiles()])
    schemas_found = {path: stored.schema}
    if len(files) > 1:
        reader = spark.read.option("basePath", path)
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            schemas_found |= dict(zip(files, pool.map(lambda file: reader.parquet(file).schema, files), strict=True))
    for file, found in schemas_found.items():
        problems = _problems(found, schema)
        if problems:
            raise SchemaMismatch(f"{name or path}: {file}: " + "; ".join(problems))
    zoneless = {f.name for f in stored.schema.fields if isinstance(f.dataType, T.TimestampNTZType)}
    return stored.select(*[F.col(f.name).cast(f.dataType) if f.name in zoneless else F.col(f.name) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table of the shop by its name with its declared schema."""
    return read_declared(spark, table_path(tables_dir, name), schemas.TABLES[name], name)


def scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog listed by id, with a null price read as 0.00."""
    df = read_table(spark, tables_dir, "products")
    return df.withColumn("price", F.coalesce("price", F.lit(0).cast(schemas.MONEY))).orderBy("id")


def scan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with their nested items; a null items array becomes empty."""
    df = read_table(spark, tables_dir, "shop_orders")
    empty = F.array().cast(T.ArrayType(schemas.ITEM))
    return df.withColumn("items", F.coalesce("items", empty))


def scan_sales_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales log as stored, newest first, then by sale id."""
    df = read_table(spark, tables_dir, "sales_log")
    return df.orderBy(F.col("sold_at").desc(), F.col("sale_id").asc())
