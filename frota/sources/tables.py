"""Read job input tables."""

from pyspark.sql import DataFrame, SparkSession

from frota.operators.projection import conform_to_schema
from frota.schemas import INPUT_TABLES
from frota.sources.filesystem import escape_glob
from frota.sources.lake import Lake
from frota.sources.run_log import RunLog

Source = Lake | str


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema, filling missing columns with nulls.

    ``source`` is either a directory containing ``<name>.parquet`` or a lake (or its root path), in
    which case the table is read from the bronze layer or the run log.
    """
    schema = INPUT_TABLES[name]
    lake = Lake.open(spark, source)
    path = f"{lake.root}/{name}.parquet"
    if lake is not source and lake.files.exists(path):
        return spark.read.schema(schema).parquet(escape_glob(path))
    if name == "run_log":
        return conform_to_schema(RunLog(lake).read(), schema)
    if not lake.exists(table := f"bronze.{name}"):
        raise FileNotFoundError(
            f"{lake.root} holds neither {name}.parquet nor a table {table}"
        )
    return conform_to_schema(lake.read(table), schema)
