"""Transform uploaded records into dataset rows in a single stage, without Python UDFs."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forcelake.functions.labels import clean_label
from forcelake.operators.columns import (
    append_attributes,
    assign_row_ids,
    filter_min_year,
    has_column,
    rename_column,
    require_columns,
    with_day_columns,
)

KEY = "measurement_id"
ROW_ID = "exercise_id"
MIN_YEAR = 2019
ADDED_COLUMNS = ("date", ROW_ID, "attr0", "attr1")

YearSource = Literal["input", "derived"]


def clean_measurements(
    records: DataFrame, *, year_source: YearSource = "input", min_year: int = MIN_YEAR
) -> DataFrame:
    """Return records from ``min_year`` onward, with ``start_time``, ``date``, ``year`` and a cleaned label.

    The output ``year`` is always derived from the start time. ``year_source`` selects the year to
    filter on: ``"input"`` uses the uploaded ``year`` field, so rows with an older or unparseable
    start time can pass; ``"derived"`` uses the start time and does not require that field.
    """
    if year_source not in ("input", "derived"):
        raise ValueError(
            f"year_source must be 'input' or 'derived', not {year_source!r}"
        )
    records = rename_column(records, "startTime", "start_time")
    require_columns(records, ["start_time", "exercise_type"])
    if year_source == "input":
        if not has_column(records, "year"):
            raise ValueError(
                "The input has no year column; use year_source='derived' to filter on the start time."
            )
        records = filter_min_year(records, "year", min_year)

    cleaned_df = with_day_columns(records, "start_time").withColumns(
        {
            "start_time": col("start_time").cast("string"),
            "exercise_type": clean_label(col("exercise_type").cast("string")),
        }
    )
    return (
        cleaned_df
        if year_source == "input"
        else filter_min_year(cleaned_df, "year", min_year)
    )


def transform_measurements(
    records: DataFrame,
    *,
    year_source: YearSource = "input",
    min_year: int = MIN_YEAR,
    keep_key: bool = False,
    first_id: int = 0,
) -> DataFrame:
    """Apply :func:`clean_measurements`, then add a unique ``exercise_id`` and the constant attributes.

    All other fields pass through, except that the app's ``measurement_id`` is dropped unless
    ``keep_key`` is set. Use ``first_id`` to avoid collisions with IDs in an existing dataset.
    """
    require_columns(records, [KEY])
    cleaned_df = clean_measurements(records, year_source=year_source, min_year=min_year)
    transformed_df = append_attributes(assign_row_ids(cleaned_df, ROW_ID, first_id))
    return transformed_df if keep_key else transformed_df.drop(KEY)
