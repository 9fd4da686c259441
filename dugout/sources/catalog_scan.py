"""Reading stored snapshot tables with their declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.text import null_if_token, quote, typed_cell


def scan_table(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give a stored table its declared types; missing-value tokens in text become NULL.

    Text columns are compared exactly against the tokens (no trimming); typed
    columns are cast, and a value that does not fit its type is NULL.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            cols.append(null_if_token(c.cast(T.StringType())).alias(field.name))
        elif have.get(field.name) == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(have.get(field.name), T.StringType):
            cols.append(typed_cell(c, field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(cols)


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """What each column of the tables holds: type, rows, cells that aren't null, and different ones.

    All columns are counted together over (column, value) pairs, which are
    pre-aggregated before they are shuffled.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(t, i, f.name, f.dataType.simpleString()) for t, df in tables.items() for i, f in enumerate(df.schema.fields)]
    declared = spark.createDataFrame(columns, "table_name string, pos int, column_name string, column_type string")
    cells = reduce(DataFrame.unionByName, [_cells(name, df) for name, df in tables.items()])
    values = cells.groupBy("table_name", "pos", "value").agg(F.count(F.lit(1)).alias("times"))
    counts = values.groupBy("table_name", "pos").agg(
        F.sum("times").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("times"))).alias("filled"),
        F.count("value").alias("distinct_values"),
    )
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "filled", "distinct_values")]
    return declared.join(counts, ["table_name", "pos"], "left").select("table_name", "column_name", "column_type", *numbers)


def _cells(name: str, df: DataFrame) -> DataFrame:
    """One row per cell, as text; NaN reads as missing, and minus zero as zero."""
    text = [
        f"CAST(nanvl({quote(f.name)}, NULL) + 0.0D AS STRING)" if isinstance(f.dataType, T.DoubleType) else f"CAST({quote(f.name)} AS STRING)"
        for f in df.schema.fields
    ]
    return df.selectExpr(f"'{name}' AS table_name", f"posexplode(array({', '.join(text)})) AS (pos, value)")


def read_snapshot_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a headed CSV snapshot as text, then apply :func:`scan_table`.

    Every field is read as text first, so the usual missing-value tokens can
    be mapped to NULL before the declared types are applied.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
        # Line breaks inside quotes belong to the cell, and stay as they are once the row's own is named.
        .option("multiLine", True)
        .option("lineSep", "\n")
        .csv(path)
    )
    return scan_table(raw, schema)
