"""Register lake tables in the Spark catalog for dashboards and other SQL clients.

Each table is exposed as a view, which can be redefined atomically. The view reads one of two
external tables over the data directories. A new version is registered as the inactive external
table, and the view is then switched to it.
"""

import threading
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Namespace prefix that avoids name collisions between lakes sharing a metastore.
PREFIX_SETTING = "spark.frota.catalogPrefix"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_catalog_lock = threading.RLock()


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(spark: SparkSession, name: str) -> str:
    """Return the prefixed, quoted catalog identifier for a namespace or qualified table name."""
    parts = (spark.conf.get(PREFIX_SETTING, "") + name).replace("`", "``").split(".")
    return ".".join(f"`{part}`" for part in parts)


def _partition_clause(location: str, folder: str) -> str:
    pairs = (part.split("=", 1) for part in folder.split("/"))
    spec = (
        f"`{column}` = {'NULL' if value == NULL_PARTITION else _sql_literal(unquote(value))}"
        for column, value in pairs
    )
    return (
        f"PARTITION ({', '.join(spec)}) LOCATION {_sql_literal(f'{location}/{folder}')}"
    )


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    name = sql_name(spark, namespace)
    with _catalog_lock:
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION {_sql_literal(location)}"
        )


def define_view(spark: SparkSession, table: str, query: str) -> None:
    name = sql_name(spark, table)
    with _catalog_lock:
        command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
        spark.sql(f"{command} VIEW {name} AS {query}")


def register_table_version(
    spark: SparkSession,
    table: str,
    version_number: int,
    schema: StructType,
    partition_by: str | None,
    location: str,
    folders: Sequence[str],
) -> None:
    """Register ``folders`` under ``location`` as a table version and point the view at it."""
    external_table = sql_name(spark, f"{table}__files{version_number % 2}")
    column_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    partition_columns = "`write`" + (f", `{partition_by}`" if partition_by else "")
    with _catalog_lock:
        spark.sql(f"DROP TABLE IF EXISTS {external_table}")
        spark.sql(
            f"CREATE TABLE {external_table} ({column_ddl}, `write` string) USING parquet"
            f" PARTITIONED BY ({partition_columns}) LOCATION {_sql_literal(location)}"
        )
        if folders:
            partition_clauses = " ".join(
                _partition_clause(location, folder) for folder in folders
            )
            spark.sql(f"ALTER TABLE {external_table} ADD {partition_clauses}")
        select_list = ", ".join(f"`{name}`" for name in schema.names)
        define_view(spark, table, f"SELECT {select_list} FROM {external_table}")
