"""Reading the source tables (Parquet at rest) with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from defecta import schemas


def table_scan(spark: SparkSession, source: str, schema: T.StructType,
               columns: list[str] | None = None) -> DataFrame:
    """Read a table with a declared schema and keep only the needed columns.

    ``source`` is a Parquet path, or a catalog table name when it holds no
    slash. Column selection and later filters reach the Parquet scan
    (``ReadSchema`` / ``PushedFilters``).
    """
    if "/" in source or source.endswith(".parquet"):
        df = spark.read.schema(schema).parquet(source)
    else:
        df = spark.table(source)
    wanted = columns or [f.name for f in schema.fields]
    return df.select(*[df[c].cast(schema[c].dataType).alias(c) for c in wanted])


# The drop folder is a folder also where the other tables lie in a catalog.
NAMED_TABLES = ("product_dictionary", "product_dim", "buffers", "stock_snapshots", "purchase_prices", "purchase_lists")


@dataclass(frozen=True)
class SourceTables:
    """The six inputs of the mart, plus the drop-folder listing, as lazy DataFrames."""

    product_dictionary: DataFrame
    product_dim: DataFrame
    buffers: DataFrame
    stock_snapshots: DataFrame
    purchase_prices: DataFrame
    purchase_lists: DataFrame
    landing_files: DataFrame | None = None

    def with_prices(self, prices: DataFrame) -> "SourceTables":
        return SourceTables(self.product_dictionary, self.product_dim, self.buffers,
                            self.stock_snapshots, prices, self.purchase_lists,
                            self.landing_files)

    def with_snapshots(self, snapshots: DataFrame) -> "SourceTables":
        return SourceTables(self.product_dictionary, self.product_dim, self.buffers,
                            snapshots, self.purchase_prices, self.purchase_lists,
                            self.landing_files)


def named_tables(spark: SparkSession, database: str) -> SourceTables:
    """Open the six source tables by their catalog names in a database."""
    return SourceTables(**{name: table_scan(spark, f"{database}.{name}", schema)
                           for name, schema in schemas.SOURCE_TABLES.items() if name in NAMED_TABLES})


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, folder: str) -> SourceTables:
    """Open every source table stored as ``<folder>/<name>.parquet``."""
    def scan(name):
        return table_scan(spark, table_path(folder, name), schemas.SOURCE_TABLES[name])

    return SourceTables(
        product_dictionary=scan("product_dictionary"),
        product_dim=scan("product_dim"),
        buffers=scan("buffers"),
        stock_snapshots=scan("stock_snapshots"),
        purchase_prices=scan("purchase_prices"),
        purchase_lists=scan("purchase_lists"),
        landing_files=scan("landing_files"),
    )
