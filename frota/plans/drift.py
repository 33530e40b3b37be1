"""Infer the schemas of landed CSV files to detect schema drift before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.csv_text import parse_field
from frota.functions.dates import TIMESTAMP_PATTERN
from frota.operators.projection import with_columns_evaluated_once
from frota.plans.bronze import EXTRACTED_FROM, FEEDS, PRICES, QUOTES, THEFT
from frota.schemas import BIGINT, DOUBLE, INSTANT, THEFT_SNAPSHOT
from frota.sources.landing import (
    find_csv_files,
    read_records,
    split_records,
    with_fields,
)
from frota.sources.tables import Source, read_table

# Regex for each inferable CSV column type, narrowest type first.
TYPE_PATTERNS = {
    "bigint": r"\A-?\d+\z",
    "double": r"\A-?\d+(?:\.\d+)?\z",
    "timestamp": TIMESTAMP_PATTERN,
}

# The header of a raw theft dump.
DUMP_COLUMNS = ("0", "1", "2", "3")

# Inferred types that are incompatible with each declared type.
_INCOMPATIBLE_TYPES = {
    BIGINT: ["timestamp", "string"],
    DOUBLE: ["timestamp", "string"],
    INSTANT: ["bigint", "double", "string"],
}


def infer_columns(records: DataFrame) -> DataFrame:
    """Return the name, inferred type and null count of each column per file, using all records.

    Input without a header, such as an empty file, is counted in a row with a null ``column_no``.
    """
    exploded_header = F.posexplode_outer("header").alias("index", "column_name")
    columns = with_fields(records).select(
        "file_path", "well_formed", "fields", exploded_header
    )
    value = F.when(F.col("well_formed"), parse_field(F.get("fields", F.col("index"))))
    cells = with_columns_evaluated_once(columns, value=value)
    inferred_type = F.when(F.count("value") == 0, "empty")
    for type_name, pattern in TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(
            F.bool_and(F.col("value").rlike(pattern)), type_name
        )
    return cells.groupBy(
        "file_path", (F.col("index") + 1).alias("column_no"), "column_name"
    ).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        F.count_if("well_formed").alias("record_count"),
        F.count_if(~F.col("well_formed")).alias("malformed_count"),
        (F.count_if("well_formed") - F.count("value")).alias("null_count"),
    )


def csv_schema_inference(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the schema of each CSV file in ``landed_files`` to detect drift before loading."""
    files = read_table(spark, source, "landed_files").filter(
        F.col("file_path").endswith(".csv")
    )
    records = split_records(files.withColumn("fault", F.lit(None)))
    return infer_columns(records).filter("column_no IS NOT NULL")


def _expected_columns() -> Column:
    """Build a map from each of a file's expected columns to its incompatible inferred types."""

    def to_map(column_types: dict) -> Column:
        incompatible = F.lit(
            [_INCOMPATIBLE_TYPES.get(dtype, []) for dtype in column_types.values()]
        )
        return F.map_from_arrays(
            F.lit(list(column_types)), incompatible.cast("array<array<string>>")
        )

    is_dump = (F.col("source_name") == THEFT.name) & F.array_contains(
        "column_names", "0"
    )
    expected = F.when(is_dump, to_map(dict.fromkeys(DUMP_COLUMNS)))
    for feed, schema in (
        (PRICES, PRICES.schema),
        (THEFT, THEFT_SNAPSHOT),
        (QUOTES, QUOTES.schema),
    ):
        declared = to_map({field.name: field.dataType for field in schema})
        expected = expected.when(F.col("source_name") == feed.name, declared)
    return expected


def landing_drift_check(spark: SparkSession, landing: str) -> DataFrame:
    """Validate the columns and types of every landed CSV file against its expected schema.

    ``verdict`` is the first that applies: ``empty`` (no records), ``drift`` (a missing, unknown or
    mistyped column), ``malformed`` (any malformed record) or ``ok``. The check is read-only.
    """
    files = find_csv_files(spark, landing, *(feed.path for feed in FEEDS))
    has_header = F.col("column_no").isNotNull()
    column = F.when(has_header, F.struct("column_no", "column_name", "inferred_type"))
    columns = F.sort_array(F.collect_list(column))
    malformed_counts = [
        F.max(F.when(cond, F.col("malformed_count")))
        for cond in (has_header, ~has_header)
    ]
    by_file = infer_columns(read_records(files)).groupBy(
        "file_path",
        F.split_part("file_path", F.lit("/"), F.lit(2)).alias("source_name"),
    )
    file_schemas = by_file.agg(
        columns["column_name"].alias("column_names"),
        columns["inferred_type"].alias("inferred_types"),
        F.max("record_count").alias("record_count"),
        sum(map(F.zeroifnull, malformed_counts)).alias("malformed_count"),
    )

    def is_mistyped(name: Column, incompatible_types: Column) -> Column:
        position = F.array_position("column_names", name).cast("int")
        return F.array_contains(
            incompatible_types, F.get("inferred_types", position - 1)
        )

    names = F.map_keys("expected")
    drift_checks = {
        "missing_columns": F.array_except(names, "column_names"),
        "unknown_columns": F.array_except(
            "column_names", F.array_append(names, EXTRACTED_FROM)
        ),
        "mistyped_columns": F.map_keys(F.map_filter("expected", is_mistyped)),
    }
    verdict = (
        F.when(F.col("record_count") + F.col("malformed_count") == 0, "empty")
        .when(F.size(F.concat(*drift_checks)) > 0, "drift")
        .when(F.col("malformed_count") > 0, "malformed")
        .otherwise("ok")
    )
    report = file_schemas.withColumn("expected", _expected_columns())
    report = report.withColumns(
        {name: F.sort_array(expr) for name, expr in drift_checks.items()}
    )
    return report.withColumn("verdict", verdict).drop("expected")
