"""Read CSV files from the landing zone, where column order and spelling may vary between files.

Expected format: UTF-8 with or without a BOM, comma-delimited, with LF or CRLF line endings. Fields
containing commas, line breaks or quotes are double-quoted, and embedded quotes are doubled. The
first record of each file is its header.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frota.functions import csv_text
from frota.functions.dates import parse_utc_timestamp
from frota.functions.numbers import parse_plain_decimal, parse_whole_number
from frota.operators.projection import with_columns_evaluated_once
from frota.schemas import BIGINT, DOUBLE, INSTANT, LINEAGE
from frota.settings import WHOLE_FILE_BYTES
from frota.sources.large_csv import compute_file_splits, open_landed_file
from frota.sources.listing import find_files
from frota.sources.scratch import staged_table

_PARSERS = {
    BIGINT: parse_whole_number,
    DOUBLE: parse_plain_decimal,
    INSTANT: parse_utc_timestamp,
}

# Lower and upper bounds on the average bytes read per task, and the target output batch size.
_LEAST_TASK_BYTES = 2**18
_MOST_TASK_BYTES = 2**27
_BATCH_BYTES = 2**23


@dataclass(frozen=True)
class LandedRows:
    """Parsed records, materialized once and shared by downstream tables."""

    records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Valid, typed rows with their source file name and modification time."""
        return self.rows_by_file.drop("file_path")

    @property
    def rows_by_file(self) -> DataFrame:
        """Same as ``rows``, plus the ``file_path`` column."""
        return self.records.filter("reason IS NULL").drop("record", "reason")

    @property
    def malformed(self) -> DataFrame:
        """Malformed records with their source file and rejection reason."""
        rejected_df = self.records.filter("reason IS NOT NULL")
        return rejected_df.select("file_path", "record", "reason", *LINEAGE.names)


def find_csv_files(spark: SparkSession, landing: str, *folders: str) -> DataFrame:
    """Recursively list CSV files in ``folders`` under ``landing``, including hidden files."""
    return find_files(spark, landing, list(folders), ".csv")


def list_files(spark: SparkSession, landing: str, folder: str = "") -> DataFrame:
    """Call ``find_csv_files`` on one directory, raising ``FileNotFoundError`` if it finds none."""
    files_df = find_csv_files(spark, landing, folder)
    if files_df.isEmpty():
        raise FileNotFoundError(f"no CSV file under {landing}/{folder}")
    return files_df


def snapshot_name(path: Column) -> Column:
    """Return the file's base name, or the directory name for a Spark snapshot's part files."""
    is_part_file = F.substring_index(path, "/", -2).contains(".csv/part-")
    parent_name = F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    return F.when(is_part_file, parent_name).otherwise(F.substring_index(path, "/", -1))


def get_latest_snapshot(files_df: DataFrame, prefix: str = "") -> DataFrame:
    """Return all files that share the most recently modified snapshot name matching ``prefix``.

    Ties are broken by descending path. Empty files are included.
    """
    name = snapshot_name(F.col("file_path"))
    matching_df = files_df.withColumn("name", name).filter(
        F.col("name").startswith(prefix)
    )
    latest_file = matching_df.orderBy(
        F.desc("modified_at"), F.desc("file_path")
    ).first()
    if latest_file is None:
        raise FileNotFoundError(f"no landed file is named {prefix}*.csv")
    return files_df.filter(name == latest_file["name"])


def read_rows(files_df: DataFrame, schema: StructType) -> LandedRows:
    """Read files with differing column layouts into one schema, parsing each file once.

    Columns are matched by name, case-insensitively; ``col_0`` maps to the header ``0``. Missing
    columns, empty fields and unparseable values become null.
    """

    def get_raw_field(name: str) -> Column:
        position = F.array_position("header", name.removeprefix("col_")).cast("int")
        return F.get("fields", position - 1)

    def cast_cell(cell: str, name: str, dtype) -> Column:
        text = F.col(cell)
        return (
            _PARSERS[dtype](text) if dtype in _PARSERS else text.try_cast(dtype)
        ).alias(name)

    df = with_fields(read_records(files_df)).filter("well_formed IS NOT NULL")
    # Unquoting and parsing each reference their input several times. Nesting them would repeat the
    # header lookup and generate a method too large for the JVM to compile.
    cells = {
        f"cell_{index}": get_raw_field(name) for index, name in enumerate(schema.names)
    }
    df = with_columns_evaluated_once(df, **cells)
    df = with_columns_evaluated_once(
        df, **{cell: csv_text.parse_field(F.col(cell)) for cell in cells}
    )
    field_count_error = F.format_string(
        "%d fields, expected %d", F.size("fields"), F.size("header")
    )
    parsed_df = df.select(
        *(
            cast_cell(cell, f.name, f.dataType)
            for cell, f in zip(cells, schema, strict=True)
        ),
        F.col("snapshot").alias("origem_arquivo"),
        F.col("modified_at").alias("data_ingestao"),
        "file_path",
        F.when(~F.col("well_formed"), F.col("record")).alias("record"),
        F.when(~F.col("well_formed"), F.coalesce("fault", field_count_error)).alias(
            "reason"
        ),
    )
    return LandedRows(staged_table(parsed_df))


def read_records(files: DataFrame) -> DataFrame:
    """Read the data records of the listed files, in the format returned by ``split_records``.

    Only the file listing is shuffled. Small files are read whole and large files in splits.
    """
    spark = files.sparkSession
    limit = WHOLE_FILE_BYTES.get(spark)
    cores = spark.sparkContext.defaultParallelism
    total, largest = files.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    whole_file = (
        "0L AS header_bytes",
        "0L AS start",
        "length AS stop",
        "string(NULL) AS fault",
    )
    splits = files.filter(F.col("length") <= limit).selectExpr("*", *whole_file)
    if largest > limit:
        splits = splits.unionByName(
            compute_file_splits(files.filter(F.col("length") > limit), limit)
        )
    num_tasks = (
        max(min(total // _LEAST_TASK_BYTES, 2 * cores - 1), total // _MOST_TASK_BYTES)
        + 1
    )
    return split_records(_texts(splits.repartition(num_tasks, "file_path", "start")))


def _texts(splits: DataFrame) -> DataFrame:
    """Read each split as standalone CSV text, with its file's header prepended."""
    metadata_cols = ["file_path", "modified_at", "fault"]

    def read_split(split: dict) -> bytes:
        if split["fault"] or not split["length"]:
            return b""
        with open_landed_file(split) as file:
            header = file.read(split["header_bytes"])
            return header + file.read_at(split["stop"] - split["start"], split["start"])

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, split in enumerate(
                batch.drop_columns("modified_at").to_pylist(), start=1
            ):
                contents.append(read_split(split))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                    metadata = batch[end - len(contents) : end].select(metadata_cols)
                    yield metadata.append_column(
                        "file_text", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    df = splits.mapInArrow(
        read_batches, splits.select(metadata_cols).schema.add("file_text", "binary")
    )
    return df.withColumn("file_text", F.col("file_text").cast("string"))


def split_records(text_df: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into ``record`` rows that include the file's ``header``.

    A text with no data records, or with a ``fault`` instead of content, produces a single row with
    a null record.
    """
    records = csv_text.records(csv_text.strip_bom(F.col("file_text")))
    records_df = with_columns_evaluated_once(text_df, records=records)
    with_header_df = with_columns_evaluated_once(
        records_df.drop("file_text"),
        snapshot=snapshot_name(F.col("file_path")),
        header=csv_text.parse_header_names(F.get("records", 0)),
    )
    record = F.explode_outer(
        F.slice("records", 2, F.greatest(F.size("records"), F.lit(0)))
    )
    return with_header_df.select(
        *with_header_df.drop("records").columns, record.alias("record")
    )


def with_fields(records: DataFrame) -> DataFrame:
    """Add ``fields`` and a ``well_formed`` flag (no fault, and field count matches the header)."""
    fields_df = with_columns_evaluated_once(
        records, fields=csv_text.fields(F.col("record"))
    )
    field_count_matches = F.array_size("fields") == F.array_size("header")
    return fields_df.withColumn(
        "well_formed", F.col("fault").isNull() & field_count_matches
    )
