"""Parse posting files delivered as text in a table: CSV in any column layout, and JSON arrays.

Both loaders return one row per record with its ``file_id``, ``record_no``, ``status``, the
``reason`` for a status other than 'ok', and the posting fields. An unreadable file yields a single
row with ``record_no`` 0. Each file is parsed within its input partition, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from lokerlens.functions import arrays, payloads, text
from lokerlens.functions.postings import NULL_MARKERS
from lokerlens.schemas import POSTING_FIELDS

OK = "ok"
BAD_RECORD = "bad_record"
BAD_FILE = "bad_file"

# An escaped quote ("") matches as two adjacent quoted segments. An unclosed quote matches to EOF.
_CELL_PATTERN = r'(?:"[^"]*+"?+)*+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = r'\A(?:"[^"]*+")*+"[^"]*+\z'


def load_csv(files: DataFrame) -> DataFrame:
    """Parse CSV files into records, mapping columns to posting fields by each file's header."""
    records = col("records")
    parsed_df = (
        _select_file_bodies(files, "csv")
        .select(
            "file_id",
            regexp_extract_all("body", lit(_RECORD_PATTERN), 0).alias("records"),
        )
        .withColumn(
            "header",
            transform(_split_csv_record(text.or_empty(get(records, 0))), _unquote_cell),
        )
    )
    is_readable = array_contains("header", "job_title")
    exploded_df = parsed_df.select(
        "file_id",
        is_readable.alias("is_readable"),
        size("header").alias("width"),
        transform(
            arrays.string_array(POSTING_FIELDS),
            lambda name: (array_position("header", name) - 1).cast("int"),
        ).alias("places"),
        posexplode(
            when(is_readable, records).otherwise(arrays.string_array([""]))
        ).alias("record_no", "record"),
    )
    split_df = exploded_df.filter(
        (col("record_no") > 0) | ~col("is_readable")
    ).withColumn("cells", _split_csv_record(col("record")))
    reason = (
        when(~col("is_readable"), "the file has no header that names job_title")
        .when(
            element_at("cells", -1).rlike(_UNCLOSED_QUOTE_PATTERN),
            "a quote never closes",
        )
        .when(
            size("cells") != col("width"),
            "the number of cells differs from the header's",
        )
    )
    ordered_cells = transform(
        "places", lambda index: _unquote_cell(get("cells", index))
    )
    values = transform(
        ordered_cells, lambda value: when(~value.isin(*NULL_MARKERS), value)
    )
    return _with_validation_status(split_df, reason, values)


def load_json(files: DataFrame) -> DataFrame:
    """Parse JSON files into records. Each file should contain one array of posting objects."""
    fields_ddl = ",".join(f"{name}:variant" for name in POSTING_FIELDS)
    parsed_df = _select_file_bodies(files, "json").select(
        "file_id",
        payloads.json_value(col("body"), "$", f"array<struct<{fields_ddl}>>").alias(
            "elements"
        ),
    )
    exploded_df = parsed_df.select(
        "file_id",
        col("elements").isNotNull().alias("is_readable"),
        posexplode(coalesce("elements", array(lit(None)))).alias("at", "element"),
    ).withColumn("record_no", when(col("is_readable"), col("at") + 1).otherwise(0))
    element = col("element")
    reason = when(~col("is_readable"), "the file is not one valid JSON array").when(
        element.isNull(), "the element is not an object"
    )
    values = transform(
        array(*(element[name] for name in POSTING_FIELDS)), payloads.scalar_text
    )
    return _with_validation_status(exploded_df, reason, values)


def select_valid_records(records_df: DataFrame) -> DataFrame:
    """Return valid records with their ``file_id``, ``record_no`` and posting fields."""
    return records_df.filter(col("status") == OK).drop("status", "reason")


def rejected(records_df: DataFrame) -> DataFrame:
    """Return invalid records and files with their rejection reasons."""
    return records_df.filter(col("status") != OK).drop(*POSTING_FIELDS)


def _select_file_bodies(files: DataFrame, file_format: str) -> DataFrame:
    """Select files of the given format and strip any leading byte-order mark (BOM)."""
    body = text.or_empty("body")
    body_without_bom = when(body.startswith("\ufeff"), substr(body, lit(2))).otherwise(
        body
    )
    filtered_df = files.filter(col("file_format") == file_format)
    return filtered_df.select("file_id", body_without_bom.alias("body"))


def _split_csv_record(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL_PATTERN})"), 1)


def _unquote_cell(cell: Column) -> Column:
    inner_text = substr(cell, lit(2), length(cell) - 2)
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(cell)


def _with_validation_status(
    records_df: DataFrame, reason: Column, values: Column
) -> DataFrame:
    """Add a validation status, and fill posting fields from ``values`` for valid records only."""
    is_valid = col("reason").isNull()
    status = when(is_valid, OK).when(col("is_readable"), BAD_RECORD).otherwise(BAD_FILE)
    return (
        records_df.withColumn("reason", reason)
        .withColumn("values", when(is_valid, values))
        .select(
            "file_id",
            "record_no",
            status.alias("status"),
            "reason",
            *(
                col("values")[index].alias(name)
                for index, name in enumerate(POSTING_FIELDS)
            ),
        )
    )
