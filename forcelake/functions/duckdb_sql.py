"""Building blocks for the DuckDB statements that the tests hold the queries against.

Each package states its results a second time in its own ``duckdb_sql`` module, as plainly as SQL
allows and without regard to scale. The statements expect one view per table.
"""


def parse_date_sql(text: str) -> str:
    prefix = f"substr({text}, 1, 10)"
    return (
        f"CASE WHEN regexp_full_match({prefix}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {prefix} NOT LIKE '0000%' "
        f"THEN TRY_CAST({prefix} AS DATE) END"
    )


def utc_timestamp_sql(instant: str) -> str:
    return f"make_timestamp(epoch_us({instant}))"


def clean_label_sql(label: str) -> str:
    return f"replace({label}, 'METER_ENDURANCE', 'METER')"


def dated_rows_sql(table: str = "measurements") -> str:
    """All rows, raw, with ``date`` and ``peak``."""
    return f"(SELECT *, {parse_date_sql('startTime')} AS date, list_max(samples) AS peak FROM {table})"


def processed_rows_sql(table: str = "measurements") -> str:
    """The rows that the transform keeps, with its ``year``, label and ``start_time``."""
    return f"""(
        SELECT * REPLACE (CAST(year(date) AS INT) AS year, {clean_label_sql('exercise_type')} AS exercise_type),
               startTime AS start_time
        FROM (SELECT * FROM {dated_rows_sql(table)} WHERE year >= 2019))"""
