"""Filtering and reshaping operators that do not shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_category(df: DataFrame, category: str) -> DataFrame:
    """Filter to one category. Matching is case- and whitespace-sensitive."""
    return df.filter(F.col("category") == category)


def unpivot_columns(df: DataFrame, columns: Sequence[str], value_col: str) -> DataFrame:
    """Unpivot ``columns`` into rows, with names in ``field`` and values in ``value_col``."""
    id_cols = [name for name in df.columns if name not in columns]
    return df.unpivot(id_cols, list(columns), "field", value_col)
