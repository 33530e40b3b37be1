"""Parse CSV text into records and fields.

Spark's CSV source applies one header to all files in a scan and cannot distinguish a short record
from one with trailing empty fields. Each landed file has its own header, so it is parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field. Inside quotes, it is escaped by doubling.
QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{QUOTED_TEXT}"?+)?+[^,\r\n]*'
CLOSED_FIELD = rf'(?:"{QUOTED_TEXT}"|(?!"))[^,\r\n]*+'


def strip_bom(text: Column) -> Column:
    return F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)


def records(text: Column) -> Column:
    """Split CSV text into raw records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"), 0)


def fields(record: Column) -> Column:
    """Split a record returned by ``records`` into raw fields, preserving quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), raw_fields).otherwise(F.split(record, ","))


def parse_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    is_empty = F.lit('""').startswith(
        field
    )  # Empty string, lone quote or empty quoted string.
    return (
        F.when(is_empty, None)
        .when(~field.startswith('"'), field)
        .when(field.contains('""'), F.regexp_replace(field, r'\A"|"(")?', "$1"))
        .otherwise(F.replace(field, F.lit('"')))
    )


def parse_header_names(record: Column) -> Column:
    """Parse a header record into lowercase column names."""
    return F.transform(
        fields(F.lower(record)), lambda f: F.coalesce(parse_field(f), F.lit(""))
    )
