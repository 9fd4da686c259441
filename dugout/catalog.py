"""Named access to the stored tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.schemas import TABLE_SCHEMAS
from dugout.sources.catalog_scan import read_snapshot_csv
from dugout.sources.sinks import folder_names

# The folder under a root that holds dated outputs, not snapshots.
OUTPUT_FOLDER = "output"


class Catalog:
    """Lazily reads ``{root}/{name}{suffix}`` as Parquet.

    Reads are lazy, so tables a job does not touch are never opened, and the
    columns and filters a job uses reach the Parquet scan.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def names(self) -> list[str]:
        """The tables under the root; hidden files and the folder of dated outputs are none."""
        found = [n for n in folder_names(self.spark, self.root) if n.endswith(self.suffix) and n[0] not in "._"]
        return sorted(n.removesuffix(self.suffix) for n in found if n != OUTPUT_FOLDER)

    def table(self, name: str) -> DataFrame:
        """The table with its declared schema when it has one (no schema inference)."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self.path(name))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


class CsvCatalog(Catalog):
    """The same over headed CSV snapshots, one folder or file per table."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        super().__init__(spark, root, suffix)

    def table(self, name: str) -> DataFrame:
        """The table with its declared types; one without a declared schema is read as text."""
        schema = TABLE_SCHEMAS.get(name) or self.spark.read.option("header", True).csv(self.path(name)).schema
        return read_snapshot_csv(self.spark, self.path(name), schema)
