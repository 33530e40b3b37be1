"""Theft extraction: parse landed ranking pages into a snapshot of typed theft metrics.

Each page's table stays nested in one row until its columns are resolved from its own header. This
allows layouts to vary between pages and avoids having to regroup rows by page.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frota.functions.html_tables import (
    get_cell_at_column,
    cell_spans,
    extract_cell_texts,
    get_cell_start_column,
    extract_first_table_rows,
    normalize_header,
    spread_cells,
)
from frota.functions.names import normalize_label, split_brand_model
from frota.functions.numbers import parse_decimal_br
from frota.operators.projection import with_columns_evaluated_once, drop_blank_keys
from frota.operators.sizing import repartition_for_parallelism
from frota.plans.bronze import THEFT
from frota.sources.lake import Lake, Output
from frota.sources.run_log import logged_run
from frota.sources.scratch import checkpoint, staged_table
from frota.sources.snapshots import write_snapshot
from frota.sources.tables import Source, read_table

SNAPSHOT_PREFIX = "susep_normalizado"
REJECTED_PAGES = "quarantine.risk_pages"

# Predicates that identify each expected column by its normalized header.
with_parsed_tables = {
    "model_pos": lambda header: header.startswith("modelo"),
    "index_pos": lambda header: header.contains("indice") & header.contains("pct"),
    "exposure_pos": lambda header: header.contains("expostos"),
    "claims_pos": lambda header: header.contains("sinistro"),
}


def with_tables(pages: DataFrame, header_only: bool = False) -> DataFrame:
    """Parse each page's first table into ``table`` (cell text), ``spans`` and ``height`` (rows)."""
    with_html_rows = with_columns_evaluated_once(
        repartition_for_parallelism(pages), html=extract_first_table_rows(F.col("html"))
    )
    rows_to_parse = F.slice("html", 1, 1) if header_only else F.col("html")
    cell_cols = {
        "table": extract_cell_texts(rows_to_parse),
        "spans": F.transform(rows_to_parse, cell_spans),
    }
    return with_columns_evaluated_once(
        with_html_rows, **cell_cols, height=F.size("html")
    ).drop("html")


def with_layouts(tables: DataFrame) -> DataFrame:
    """Add the normalized ``headers``, the position of each expected column, and the ``outcome``."""
    with_headers = with_columns_evaluated_once(
        tables, headers=F.transform(F.get("table", 0), normalize_header)
    )
    header_indices = {
        name: F.nullifzero(
            F.array_position(F.transform("headers", predicate), True)
        ).cast("int")
        for name, predicate in with_parsed_tables.items()
    }
    positions = {
        name: get_cell_start_column(F.col(name), F.get("spans", 0))
        for name in header_indices
    }
    outcome = (
        F.when(F.col("headers").isNull(), "no_table")
        .when(
            F.col("model_pos").isNull() | F.col("index_pos").isNull(), "missing_column"
        )
        .otherwise("ok")
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(with_headers, **header_indices), **positions
    ).withColumn("outcome", outcome)


def parse_theft_metrics(layouts: DataFrame) -> DataFrame:
    """Return one typed row per data row of a valid page; invalid pages yield one null-named row."""

    def select_cells(cells: Column, spans: Column) -> Column:
        return F.struct(
            *(
                get_cell_at_column(F.col(n), cells, spans).alias(n)
                for n in with_parsed_tables
            )
        )

    data_rows = F.slice(F.zip_with("table", "spans", select_cells), 2, F.size("table"))
    projected = with_columns_evaluated_once(
        layouts, table=F.when(F.col("outcome") == "ok", data_rows)
    )
    exploded = projected.withColumn("cells", F.explode_outer("table"))
    get_cell = F.col("cells").getField

    with_labels = with_columns_evaluated_once(
        exploded, label=normalize_label(get_cell("model_pos"))
    )
    return with_columns_evaluated_once(
        with_labels, name=split_brand_model(F.col("label"))
    ).select(
        "page_id",
        "url",
        "outcome",
        F.col("name.marca").alias("marca"),
        F.col("name.modelo").alias("modelo_susep"),
        parse_decimal_br(get_cell("index_pos")).alias("indice_roubo_percentual"),
        parse_decimal_br(get_cell("exposure_pos")).alias("veiculos_expostos"),
        parse_decimal_br(get_cell("claims_pos")).alias("numero_sinistros"),
        F.col("fetched_at").alias("data_extracao"),
    )


def _quarantine(lake: Lake, pages: DataFrame, reason: Column) -> None:
    lake.replace(REJECTED_PAGES, pages.select("page_id", "url", reason.alias("reason")))


def html_table_cells(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the cell text of each page's first table by row; quarantine pages with no table."""
    tables = checkpoint(with_tables(read_table(spark, source, "risk_pages")))
    _quarantine(
        Lake.open(spark, output), tables.filter(F.size("table") == 0), F.lit("no_table")
    )
    expanded_rows = F.zip_with("table", "spans", spread_cells)
    return tables.select(
        "page_id", F.posexplode(expanded_rows).alias("row_no", "cells")
    )


def page_layout_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Locate the expected columns in each page's header to detect layout changes."""
    tables = with_tables(read_table(spark, source, "risk_pages"), header_only=True)
    data_row_count = (
        F.greatest(F.col("height") - 1, F.lit(0)).cast("bigint").alias("data_rows")
    )
    headers = spread_cells(F.col("headers"), F.get("spans", 0)).alias("headers")
    positions = [F.col(name).cast("int") for name in with_parsed_tables]
    return with_layouts(tables).select(
        "page_id", "outcome", headers, *positions, data_row_count
    )


def extract_theft_metrics(lake: Lake, source: Source) -> DataFrame:
    """Return ``page_id`` and the snapshot columns for each data row; quarantine invalid pages."""
    layouts = with_layouts(with_tables(read_table(lake.spark, source, "risk_pages")))
    metrics = staged_table(parse_theft_metrics(layouts))
    _quarantine(lake, metrics.filter(F.col("outcome") != "ok"), F.col("outcome"))
    return drop_blank_keys(metrics, ["marca"]).drop("url", "outcome")


def theft_extract(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    snapshot_folder: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Parse the landed ranking pages, write a timestamped theft snapshot and return its rows.

    Pages missing a table, a model column or an index column are quarantined with the reason.
    ``snapshot_folder`` defaults to the theft landing folder under the lake root.
    """
    with logged_run(spark, output, "theft_extract") as lake:
        metrics = extract_theft_metrics(lake, source)
        folder = snapshot_folder or THEFT.folder(lake.root)
        snapshot_time = run_time or datetime.now(UTC)
        write_snapshot(metrics.drop("page_id"), folder, SNAPSHOT_PREFIX, snapshot_time)
        return metrics
