"""Readers for CSV files with a header, quotes escaped by doubling and optional multiline fields."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.operators.numbering import with_file_order_row_numbers
from plumeline.schemas import Table, UnreadableSourceError, require_columns

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_READ_OPTIONS = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}

# Spark reads a quoted empty field as null unless `nullValue` is set to another string. This value
# is a Unicode noncharacter, which is reserved for internal use.
_SENTINEL = "\ufdd0"

# In a valid record, each field is either quoted with inner quotes doubled, or has no leading quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A\uFEFF?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output losslessly, distinguishing empty strings from nulls."""
    reader = spark.read.options(**_READ_OPTIONS, nullValue=_SENTINEL, mode="FAILFAST")
    return reader.schema(schema).csv(path)


def read_csv_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an input table from CSV with its declared types; empty fields become null.

    Columns are matched by header name. If the table's id column is missing, rows are numbered in
    file order so that the first row for a duplicate key is well defined. An unclosed quote raises
    an `UnreadableSourceError`, since later lines would be parsed as part of that field. Files are
    split across tasks unless a field contains a line break.
    """
    id_column = table.id_column
    options = {**_READ_OPTIONS, "multiLine": _has_multiline_records(spark, path)}
    header_schema = spark.read.options(**options).csv(path).schema
    required_columns = [name for name in table.required if name != id_column]
    require_columns(header_schema.names, required_columns, f"{table.name} at {path}")
    declared_fields = {
        field.name: field for field in table.schema if field.name not in table.loose
    }
    schema = StructType(
        [declared_fields.get(field.name, field) for field in header_schema]
    )
    df = spark.read.options(**options).schema(schema).csv(path)
    return df if id_column in df.columns else with_file_order_row_numbers(df, id_column)


def _has_multiline_records(spark: SparkSession, path: str) -> bool:
    """Return whether any record spans multiple lines. Raises on malformed quoting.

    A line starts inside a quoted field if an odd number of quotes precedes it. After adding quotes
    to balance fields that are open at either end, every line must match the record pattern.
    """
    line = F.col("value")
    lines_df = spark.read.text(path).select(
        line,
        F.col("_metadata.file_path").alias("file"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    quoted_lines_df = lines_df.where(line.contains('"'))
    if quoted_lines_df.where(~line.rlike(_RECORD_PATTERN)).isEmpty():
        return False

    file_window = Window.partitionBy("file").orderBy("place")
    quote_count = F.regexp_count(line, F.lit('"'))
    ends_in_quotes = F.sum(quote_count).over(file_window) % 2
    starts_in_quotes = (ends_in_quotes + quote_count) % 2
    opening_quote, closing_quote = (
        F.repeat(F.lit('"'), n.cast("int")) for n in (starts_in_quotes, ends_in_quotes)
    )
    is_unclosed_at_eof = (ends_in_quotes == 1) & F.lead(line).over(file_window).isNull()
    is_malformed = is_unclosed_at_eof | ~F.concat(
        opening_quote, line, closing_quote
    ).rlike(_RECORD_PATTERN)
    if (
        malformed_row := quoted_lines_df.withColumn("is_broken", is_malformed)
        .where("is_broken")
        .first()
    ):
        raise UnreadableSourceError(
            f"unclosed quote in {malformed_row.file} near {malformed_row.value[:200]!r}"
        )
    return True
