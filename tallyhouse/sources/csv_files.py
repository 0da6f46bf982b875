"""Parse landed CSV files into numbered records of string cells.

``spark.read.csv`` supports one encoding and one header layout per scan and doesn't number records, but source
files vary in both and their records are identified by number. Instead, a single scan decodes all files and splits
them into blocks of records. Shuffling the blocks distributes a very large file across many tasks.

Records that fit their header are then read by Spark's CSV parser with an explicit schema. That parser needs
the field count up front, so header rows, records with extra fields and very wide files are split by regex instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import replace_literal, trimmed
from tallyhouse.schemas import to_ddl
from tallyhouse.sources.headers import Layout

RECORDS_PER_BLOCK = 256
# Data cells that are empty or equal to this marker are read as null.
NULL_CELL = "NA"
# Files with more columns than this are ignored when sizing the parser schema.
MAX_DECLARED_CELLS = 64

# Only a doubled quote is an escape; by default the parser would also drop backslashes and NUL characters.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "nullValue": NULL_CELL,
    "emptyValue": NULL_CELL,
}
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_WITH_DELIMITER = rf"((?:{_QUOTED})?+[^,]*+),"


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def ends_within_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
    )


def split_records(text: Column) -> Column:
    """Split CSV text into raw records, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def _text() -> Column:
    """Decode ``content`` as UTF-8, falling back to Latin-1, and strip any byte order mark."""
    content = F.col("content")
    body = F.when(
        F.substring(content, 1, 3) == F.lit(_BYTE_ORDER_MARK),
        F.substr(content, F.lit(4)),
    ).otherwise(content)
    return F.when(is_utf8(content), body.cast("string")).otherwise(
        F.decode(body, "ISO-8859-1")
    )


def _split_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_WITH_DELIMITER), 1
    )


def _field_count(record: Column) -> Column:
    comma_count = F.octet_length(record) - F.octet_length(
        replace_literal(record, ",", "")
    )
    return F.when(record.contains('"'), F.size(_split_raw_fields(record))).otherwise(
        comma_count + 1
    )


def _parse_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        unescaped = replace_literal(
            F.substring(field, 2, F.length(field) - 2), '""', '"'
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    unquoted_fields = F.transform(_split_raw_fields(record), unquote)
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def parse_headers(first_record: Column) -> Column:
    return F.coalesce(F.transform(_parse_fields(first_record), trimmed), F.array())


def with_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its trimmed ``headers``; an empty file gets an empty array."""
    raw_headers = files.withColumn(
        "headers", F.regexp_extract(_text(), _RECORD, 0)
    ).drop("content")
    return raw_headers.withColumn(
        "headers", parse_headers(F.nullif("headers", F.lit("")))
    )


def split_into_blocks(files: DataFrame) -> DataFrame:
    """Split files into evenly partitioned blocks of raw records: (file_id, file_name, headers, block_no, block)."""
    last_index = F.size("records") - 1

    def build_block(start: Column) -> Column:
        # Within ``transform``, ``slice`` would copy all records of the file for each block.
        indices = F.sequence(start, F.least(start + RECORDS_PER_BLOCK - 1, last_index))
        return F.transform(indices, lambda index: F.get("records", index))

    blocks = F.when(
        last_index >= 0,
        F.transform(
            F.sequence(F.lit(0), last_index, F.lit(RECORDS_PER_BLOCK)), build_block
        ),
    )
    split_files = files.withColumn("records", split_records(_text()))
    files_with_headers = split_files.withColumn(
        "headers", parse_headers(F.get("records", 0))
    )
    exploded = files_with_headers.select(
        "file_id",
        "file_name",
        "headers",
        F.posexplode(blocks).alias("block_no", "block"),
    )
    return exploded.repartition("file_id", "block_no")


def _numbered(blocks: DataFrame, layout: Layout) -> DataFrame:
    """Explode blocks into records with ``text``, ``row_no``, ``field_count``, header ``width`` and layout columns."""
    records = blocks.withColumns({"width": F.size("headers"), **layout})
    records = records.select("*", F.posexplode("block").alias("place", "text"))
    row_no = F.col("block_no") * RECORDS_PER_BLOCK + F.col("place")
    return records.withColumns(
        {"row_no": row_no, "field_count": _field_count(F.col("text"))}
    )


def _nullify_missing_values(fields: Column | str) -> Column:
    return F.transform(fields, lambda field: F.when(~field.isin("", NULL_CELL), field))


def parse_all_records(blocks: DataFrame) -> DataFrame:
    """Parse every record into (file_id, file_name, row_no, cells, overlong), with the header as row 0.

    A record shorter than the header is padded with nulls; a longer one keeps all its fields.
    """
    missing_count = F.col("width") - F.col("field_count")
    padded = F.concat(
        _nullify_missing_values("fields"),
        F.array_repeat(F.lit(None).cast("string"), missing_count),
    )
    cells = F.when(F.col("row_no") == 0, F.transform("fields", trimmed)).otherwise(
        padded
    )
    parsed = _numbered(blocks, {}).withColumn("fields", _parse_fields(F.col("text")))
    return parsed.select(
        "file_id",
        "file_name",
        "row_no",
        cells.alias("cells"),
        (missing_count < 0).alias("overlong"),
    )


def parse_loadable_records(
    blocks: DataFrame, layout: Layout, preserve_order: bool = False
) -> DataFrame:
    """Parse data records into (file_id, file_name, row_no, cells) and layout columns, skipping any with extra fields.

    Each record has one cell per header in its own file, so a very wide file adds no overhead to the others. With
    ``preserve_order``, rows are ordered by file and record number, which only requires sorting the blocks.
    """
    widths = blocks.select(F.size("headers").alias("width")).filter(
        F.col("width") <= MAX_DECLARED_CELLS
    )
    schema_width = widths.agg(F.max("width")).first()[0] or 1
    schema = to_ddl({f"cell_{index}": "string" for index in range(schema_width)})
    fits_schema = F.col("width") <= schema_width
    padded = F.concat("text", F.repeat(F.lit(","), schema_width - F.col("field_count")))
    cells = F.when(fits_schema, F.expr("slice(array(parsed.*), 1, width)")).otherwise(
        _nullify_missing_values(_parse_fields(F.col("text")))
    )
    return (
        _numbered(
            blocks.orderBy("file_id", "block_no") if preserve_order else blocks, layout
        )
        .filter("row_no > 0 AND field_count <= width")
        .withColumn(
            "parsed", F.when(fits_schema, F.from_csv(padded, schema, _CSV_OPTIONS))
        )
        .select("file_id", "file_name", "row_no", cells.alias("cells"), *layout)
    )
