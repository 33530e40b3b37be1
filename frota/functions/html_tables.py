"""Parse the first table of a possibly malformed HTML page into rows of cell text.

Unclosed cells and rows end where the next begins. Row spans and nested tables are not supported.
"""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from frota.functions.text import WHITE_SPACE, fold

# Header replacements, applied in order: the footnote marker, symbols, double underscores.
HEADER_REPLACEMENTS = {"(*)": "", "%": "pct", "/": "_", "__": "_"}

# Matches the rest of a tag. A quoted attribute value may contain a closing angle bracket.
_TAG_END_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+>"""


def _opening_tag_pattern(tag_names: str) -> str:
    return rf"<(?:{tag_names})(?:>|[\s/]{_TAG_END_PATTERN})"


def _until_tag_pattern(tag_names: str) -> str:
    """Build a regex matching all text up to the next opening or closing tag in ``tag_names``."""
    return rf"[^<]*+(?:<(?!/?+(?:{tag_names})[\s/>])[^<]*+)*+"


_NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)[\s>].*?(?:</\1\s*>|\z))"
)
_TABLE_PATTERN = rf"(?i){_opening_tag_pattern('table')}({_until_tag_pattern('table')})"
_ROW_PATTERN = rf"(?i){_opening_tag_pattern('t[rdh]')}{_until_tag_pattern('t(?:r|head|body|foot)')}"
_CELL_PATTERN = rf"(?i){_opening_tag_pattern('t[dh]')}({_until_tag_pattern('t[dh]')})"
_COLSPAN_PATTERN = r"""(?i)\A<[^>]*?[\s"']colspan\s*=\s*["']?\s*0*([1-9]\d*)"""


def extract_first_table_rows(page: Column) -> Column:
    """Extract each row's HTML from the first uncommented table, or an empty array if none."""
    content = F.regexp_replace(F.coalesce(page, F.lit("")), _NON_CONTENT_PATTERN, "")
    return F.regexp_extract_all(
        F.regexp_extract(content, _TABLE_PATTERN, 1), F.lit(_ROW_PATTERN), 0
    )


def extract_cell_texts(rows: Column) -> Column:
    """Extract the text of each row's cells, without expanding colspans."""
    return _decode_html_cells(
        F.transform(
            rows, lambda row: F.regexp_extract_all(row, F.lit(_CELL_PATTERN), 1)
        )
    )


def cell_spans(row: Column) -> Column:
    """Return the colspan of each cell in a row, or null if no cell declares one."""

    def parse_colspan(cell: Column) -> Column:
        return F.coalesce(
            F.regexp_extract(cell, _COLSPAN_PATTERN, 1).try_cast("double"), F.lit(1)
        )

    has_colspan = row.contains("=") & row.rlike("(?i)colspan")
    return F.when(
        has_colspan,
        F.transform(F.regexp_extract_all(row, F.lit(_CELL_PATTERN), 0), parse_colspan),
    )


def spread_cells(cells: Column, spans: Column) -> Column:
    """Expand colspans by repeating each cell once per column that it spans."""
    repeated = F.zip_with(
        cells, spans, lambda cell, span: F.array_repeat(cell, span.cast("int"))
    )
    return F.coalesce(F.flatten(repeated), cells)


def get_cell_start_column(cell_number: Column, spans: Column) -> Column:
    """Return the column in which a cell starts. Cell and column numbers are 1-based."""
    preceding_spans = F.slice(spans, 1, cell_number - 1)
    return F.coalesce(
        F.aggregate(preceding_spans, F.lit(1.0), lambda acc, span: acc + span),
        cell_number,
    )


def get_cell_at_column(column_number: Column, cells: Column, spans: Column) -> Column:
    """Return the cell covering a column, or null if there is none, without expanding colspans."""

    def accumulate_span(acc: Column, span: Column) -> Column:
        end = acc["end"] + span
        cell_count = acc["cells"] + (end < column_number).cast("int")
        return F.struct(end.alias("end"), cell_count.alias("cells"))

    initial = F.struct(F.lit(0.0).alias("end"), F.lit(0).alias("cells"))
    cells_before = F.aggregate(spans, initial, accumulate_span)["cells"]
    index = F.when(
        column_number.isNotNull(), F.coalesce(cells_before, column_number - 1)
    )
    return F.get(cells, index.try_cast("int"))


def _decode_html_cells(tables: Column) -> Column:
    """Convert cell HTML to plain text. Uses a UDF because Spark cannot decode HTML entities."""
    br_re = re.compile(_opening_tag_pattern("[bB][rR]"))
    tag_re = re.compile(rf"</?[A-Za-z!?]{_TAG_END_PATTERN}")
    whitespace_re = re.compile(f"[{WHITE_SPACE}]+")
    needs_cleaning_pattern = f"[<&{WHITE_SPACE.replace(' ', '')}]|^ |  | $"

    def clean_cell(cell: str) -> str:
        return whitespace_re.sub(
            " ", html.unescape(tag_re.sub("", br_re.sub(" ", cell)))
        ).strip(" ")

    @F.arrow_udf("array<array<string>>")
    def clean_batch(batch: pa.Array) -> pa.Array:
        cells = batch.values.values
        needs_cleaning = pc.match_substring_regex(cells, needs_cleaning_pattern)
        cleaned = pa.array(
            map(clean_cell, cells.filter(needs_cleaning).to_pylist()), cells.type
        )
        cells = pc.replace_with_mask(cells, needs_cleaning, cleaned)
        rows = pa.ListArray.from_arrays(batch.values.offsets, cells)
        return pa.ListArray.from_arrays(batch.offsets, rows)

    return clean_batch(tables)


def normalize_header(header: Column) -> Column:
    """``Índice (*) Roubo/Furto (%)`` becomes ``indice_roubo_furto_(pct)``."""
    name = F.regexp_replace(F.lower(fold(header)), r"\s+", "_")
    for old, new in HEADER_REPLACEMENTS.items():
        name = F.replace(name, F.lit(old), F.lit(new))
    return name
