"""CSV export with a byte-order mark and a header, as spreadsheet tools expect.

Every part file starts with U+FEFF and the header: the mark is written as part
of the first column's name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

BOM = "\ufeff"


def csv_field(value: Column) -> Column:
    """One CSV field: null is empty; text with a comma, quote, CR or LF is
    quoted with inner quotes doubled."""
    text = value.cast("string")
    needs_quotes = text.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(text), F.lit(""))


def _texts(df: DataFrame) -> list[Column]:
    """All columns, with times as yyyy-MM-dd HH:mm:ss."""
    return [F.date_format(f.name, "yyyy-MM-dd HH:mm:ss").alias(f.name) if isinstance(f.dataType, (TimestampNTZType, TimestampType))
            else F.col(f.name) for f in df.schema.fields]


def csv_lines(df: DataFrame) -> DataFrame:
    """Add ``line``: the row as CSV text in column order, as ``write_csv_export`` writes it."""
    return df.withColumn("line", F.concat_ws(",", *map(csv_field, _texts(df))))


def write_csv_export(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, each starting with a BOM and
    the header line.

    The comment sign is set to a comma, which is quoted anyway; otherwise a
    row that starts with # would get quotes.
    """
    rows = df.select(*_texts(df))
    rows.toDF(BOM + df.columns[0], *df.columns[1:]).write.mode("overwrite").options(
        header=True, escape='"', comment=",", nullValue="", emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
