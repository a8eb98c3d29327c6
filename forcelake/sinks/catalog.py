"""Register partitioned tables in the Spark catalog so they can be queried by name."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql.functions import col

from forcelake import storage
from forcelake.schemas import quoted
from forcelake.sinks.table import PartitionedTable


def publish_table(table: PartitionedTable, name: str) -> None:
    """Create or update the external catalog table ``name`` over ``table``.

    Call this after each load to register new partitions and columns without copying data. Older files are
    rewritten only after a type change, since a catalog table has one type per column. Raises ``ValueError``
    if ``name`` already exists and is not an external table at the same location.
    """
    spark = table.spark
    schema = table.read([]).schema
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    if spark.catalog.tableExists(name):
        if not _is_external_table_for(table, name):
            raise ValueError(
                f"{name} exists and is not an external table over {table.path}."
            )
        if dict(spark.table(name).dtypes) != column_types:
            # Dropping an external table does not delete its data files.
            spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
    table.unify_types()
    location = table.path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))}) LOCATION '{location}'",
        {"name": name},
    )
    spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    spark.catalog.refreshTable(name)


def _is_external_table_for(table: PartitionedTable, name: str) -> bool:
    describe_df = table.spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    )
    metadata = dict(
        describe_df.filter(col("col_name").isin("Type", "Location"))
        .select("col_name", "data_type")
        .collect()
    )
    if metadata.get("Type") != "EXTERNAL":
        return False
    location = metadata["Location"]
    return table.path in {
        storage.qualify_path(table.spark, path)
        for path in (location, unquote(location))
    }
