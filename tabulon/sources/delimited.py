"""CSV readers and writers that round-trip strings losslessly."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabulon.functions.columns import column, first_match
from tabulon.functions.numbers import NUMBER_PATTERN
from tabulon.sources import files

LATIN_1 = "ISO-8859-1"

# Multiline CSV files are not splittable, so cap each output file at a size that a single task can read.
_MOST_CELLS_PER_FILE = 8_000_000

# Default null markers for files of unknown origin.
MISSING_CELLS = ("", "NA", "N/A", "NaN", "null", "NULL")

# Candidate types for schema inference, with numeric types narrowest first. Each boolean spelling has its own
# entry, so that a column with mixed spellings is inferred as string.
_NUMBER_TYPES = ("bigint", "decimal(38,0)", "double")
_BOOLEAN_SPELLINGS = (("true", "false"), ("True", "False"), ("TRUE", "FALSE"))
_CELL_TYPES = (*_NUMBER_TYPES, *("boolean" for _ in _BOOLEAN_SPELLINGS), "string")

# A Unicode noncharacter. Using it as the null marker stops Spark from reading quoted empty strings as null.
_UNUSED_CELL = chr(0xFFFF)


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Files have a header, and quotes inside a quoted field are escaped by doubling.

    Multiline files are each read by a single task; set ``multiline=False`` to let Spark split
    large files. With ``keep_empty_text``, a quoted empty field is read as an empty string rather than null.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    quote: str = '"'
    multiline: bool = True
    keep_empty_text: bool = True

    def reader_options(self) -> dict[str, str | bool]:
        null_marker = _UNUSED_CELL if self.keep_empty_text else ""
        return {
            **self._options(),
            "multiLine": self.multiline,
            "nullValue": null_marker,
        }

    def writer_options(self) -> dict[str, str | bool]:
        return {
            **self._options(),
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def _options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "quote": self.quote,
            "escape": self.quote,
        }


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = Dialect(),
    named_by: str | None = None,
    mode: str = "error",
) -> None:
    """Write ``df`` as CSV using the given Spark save mode: one file per task, or several for large partitions.

    With ``named_by``, the output is partitioned by that column. Each value gets a directory of part files, so
    a skewed value is still written in parallel.
    """
    max_records = _MOST_CELLS_PER_FILE // max(len(df.columns), 1)
    writer = df.write.mode(mode).options(
        maxRecordsPerFile=max_records, **dialect.writer_options()
    )
    (writer.partitionBy(named_by) if named_by else writer).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read CSV with the given schema, or with all columns as strings if there is none.

    A blank header field at position n is named ``Unnamed: n``.
    """
    df = spark.read.options(**dialect.reader_options()).csv(path, schema=schema)
    if schema is not None:
        return df
    column_names = (
        f"Unnamed: {position}" if name == f"_c{position}" or not name.strip() else name
        for position, name in enumerate(df.columns)
    )
    return df.toDF(*column_names)


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    missing: Sequence[str] = MISSING_CELLS,
) -> DataFrame:
    """Read CSV and infer its schema, giving each column the narrowest type that fits all its values.

    Spark's built-in inference supports only one null marker, so a single ``NA`` would turn numbers into strings.
    """
    raw_df = read_csv(spark, path, dialect=dialect)
    type_masks = raw_df.agg(
        *(F.bit_or(_cell_type_flag(column(name), missing)) for name in raw_df.columns)
    ).first()
    return _cast_columns(
        raw_df,
        {
            name: _common_type(mask or 0)
            for name, mask in zip(raw_df.columns, type_masks)
        },
        missing,
    )


def read_csv_with_types(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    dialect: Dialect = Dialect(),
    missing: Sequence[str] = MISSING_CELLS,
) -> DataFrame:
    """Read CSV with the column types of an earlier file, so that parsing a value never depends on other rows.

    Columns are matched by name. Unmatched columns remain strings, and values that fail to cast become null.
    """
    return _cast_columns(read_csv(spark, path, dialect=dialect), types, missing)


def _cast_columns(
    text: DataFrame, types: Mapping[str, str], missing: Sequence[str]
) -> DataFrame:
    def cast_column(name: str) -> Column:
        return (
            F.when(~column(name).isin(*missing), column(name))
            .try_cast(types.get(name, "string"))
            .alias(name)
        )

    return text.select(*map(cast_column, text.columns))


def _cell_type_flag(cell: Column, missing: Sequence[str]) -> Column:
    """Return the bit flag for the cell's type. The regex runs only on non-integers that start like a number."""
    bigint_flag, decimal_flag, double_flag, *bool_flags, string_flag = (
        1 << bit for bit in range(len(_CELL_TYPES))
    )
    prefix = F.rtrim(cell, F.lit("0123456789"))
    integer_rules = [
        (cell.try_cast(dtype).isNotNull(), flag)
        for dtype, flag in zip(_NUMBER_TYPES, (bigint_flag, decimal_flag))
    ]
    starts_like_number = (cell < ":") | cell.startswith("i") | cell.startswith("I")
    rules = [
        (cell.isNull() | cell.isin(*missing), 0),
        (
            prefix.isin("", "+", "-") & ~cell.isin("", "+", "-"),
            first_match(integer_rules, double_flag),
        ),
        *(
            (cell.isin(*spelling), flag)
            for spelling, flag in zip(_BOOLEAN_SPELLINGS, bool_flags)
        ),
        (
            starts_like_number
            & cell.rlike(NUMBER_PATTERN + r"|^[+-]?(?i:inf|infinity)$"),
            double_flag,
        ),
    ]
    return first_match(rules, string_flag)


def _common_type(type_mask: int) -> str:
    types = [name for bit, name in enumerate(_CELL_TYPES) if type_mask >> bit & 1]
    return (
        types[-1]
        if len(types) == 1 or types and types[-1] in _NUMBER_TYPES
        else "string"
    )


def read_matching_csv(
    spark: SparkSession,
    folder: str,
    fragments: Sequence[str],
    schema: str,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Read and union the entries of ``folder`` whose names contain all ``fragments``; others are never opened.

    An entry is a file or a directory of part files. ``source_file`` holds each row's input path.
    """
    paths = [
        files.escape_glob(os.path.join(folder, name))
        for name in files.list_names(spark, folder)
        if all(fragment in unquote(name) for fragment in fragments)
    ]
    return read_csv(spark, paths, schema, dialect).withColumn(
        "source_file", F.col("_metadata.file_path")
    )
