"""Column naming operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dugout.functions.text import quote


def bind_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position to ``names``.

    A list whose length differs from the column count is an error, never a
    partial rename.
    """
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(
            f"cannot bind {len(names)} names to a table of {len(df.columns)} columns"
        )
    return df.toDF(*names)


def namespace_columns(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name, keys included, keeping order and types."""
    return df.selectExpr(*[f"{quote(c)} AS {quote(c + suffix)}" for c in df.columns])
