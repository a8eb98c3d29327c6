"""Conversions to and from the pandas API on Spark. The data stays distributed."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from forcelake.operators.columns import require_columns

if TYPE_CHECKING:
    import pyspark.pandas as ps


def to_indexed_frame(
    df: DataFrame, index_column: str = "measurement_id"
) -> ps.DataFrame:
    """Return a pandas-on-Spark view of ``df`` indexed by ``index_column``, which may contain duplicates and nulls.

    An explicit index also avoids the extra pass Spark would need to generate a default index.
    """
    require_columns(df, [index_column])
    return df.pandas_api(index_col=index_column)


def from_indexed_frame(psdf: ps.DataFrame, keep_index: bool = False) -> DataFrame:
    """Convert a pandas-on-Spark DataFrame to a Spark DataFrame, dropping the index unless ``keep_index`` is set."""
    return psdf.to_spark(index_col=list(psdf.index.names) if keep_index else None)
