"""Landing CSV files stored one physical line per row.

The landing table holds ``line_id`` (ascending in file order), ``path``,
``line_no`` and ``line``. Splitting happens with Spark's own text functions, so a
file of any size is split in parallel, line by line, with no Python in the
loop, and in a time that grows with the length of the line. The dialect: comma separated; a double-quoted field may hold commas and
doubled quotes; one trailing carriage return per line is dropped; an empty
field, ``NULL`` or ``\\N`` is null whether quoted or not; every other text is
kept exactly, without trimming or normalisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NULL_MARKERS = ["", "NULL", "\\N"]
BOM = "\ufeff"


def strip_line(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Positional fields of one CSV line, unquoted, null markers as null."""
    return _fields(strip_line(line))


def _fields(line: Column) -> Column:
    """Split at the commas outside quotes.

    Between a line's quotes, every other piece lies outside any quoted field.
    Its commas become line breaks, which no physical line holds, and the line
    is put together again and split there.
    """
    outside = F.transform(F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece))
    return F.transform(F.split(F.array_join(outside, '"'), "\n", -1), _unquote)


def _unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field, undouble inner quotes, map null markers."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(value)


def header_names(line: Column) -> Column:
    """Column names from a header line: no leading BOM, no trailing CR."""
    cleaned = F.regexp_replace(strip_line(line), f"^{BOM}", "")
    return _fields(cleaned)


def first_lines(landing: DataFrame) -> DataFrame:
    """The first line number of every file (its header)."""
    return landing.groupBy("path").agg(F.min("line_no").alias("_header_no"))


def data_lines(landing: DataFrame, path_filter: Column | None = None) -> DataFrame:
    """Every line but each file's first, with its positional fields.

    Columns: line_id, path, line_no, n_fields, fields. The per-file header
    line number is a group-by of one row per file, joined back by path.
    """
    src = landing if path_filter is None else landing.filter(path_filter)
    lines = src.join(first_lines(src), "path").filter(F.col("line_no") != F.col("_header_no"))
    fields = split_fields(F.col("line"))
    return lines.select("line_id", "path", "line_no", fields.alias("fields")).withColumn(
        "n_fields", F.size("fields"))


def csv_scan_positional(landing: DataFrame) -> DataFrame:
    return data_lines(landing).select("path", "line_no", "n_fields", "fields")


def split_record(record: Column) -> Column:
    """Positional fields of one record, whose quoted fields may hold line feeds."""
    one_line = F.replace(F.replace(record, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return F.transform(_fields(one_line), lambda f: F.replace(F.replace(f, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def join_records(lines: DataFrame, chunk_lines: int = 100_000) -> DataFrame:
    """Put records together whose quoted fields span lines: (path, start, record).

    A line begins a record if an even number of quotes stands before it in its
    file. Files are cut into chunks of lines; each chunk counts its own quotes,
    and a running sum over the chunks tells how many came before. So a large
    file is read by many tasks. ``start`` orders the records of a file. A quote
    that is never closed makes the rest of its file one record.
    """
    text = strip_line(F.col("line"))
    lines = lines.select("path", F.struct("line_no", "line_id").alias("at"), text.alias("text"),
                         F.floor(F.col("line_no") / chunk_lines).alias("chunk"),
                         (F.length(text) - F.length(F.translate(text, '"', ""))).alias("quotes"))
    earlier = Window.partitionBy("path").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("path", "chunk").agg(F.sum("quotes").alias("n")).select(
        "path", "chunk", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("quotes_before"))
    in_chunk = Window.partitionBy("path", "chunk").orderBy("at")
    before = F.col("quotes_before") + F.sum("quotes").over(in_chunk) - F.col("quotes")
    begun = lines.join(chunks, ["path", "chunk"]).withColumn("begins", before % 2 == 0).withColumn(
        "start", F.last(F.when(F.col("begins"), F.col("at")), ignorenulls=True).over(in_chunk))
    # Most records are one line and need no grouping.
    is_whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    # A chunk may begin inside a record of an earlier one: its last start is carried over.
    starts = begun.groupBy("path", "chunk").agg(F.max("start").alias("last")).select(
        "path", "chunk", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    parts = begun.where(~is_whole).join(starts, ["path", "chunk"]).groupBy("path", F.coalesce("start", "carried").alias("start")).agg(
        F.array_sort(F.collect_list(F.struct("at", "text"))).alias("parts"))
    return begun.where(is_whole).select("path", "start", F.col("text").alias("record")).unionByName(
        parts.select("path", "start", F.array_join("parts.text", "\n").alias("record")))


BIGINT_TEXT = r"^-?[0-9]{1,18}$"
DOUBLE_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def infer_types(landing: DataFrame, path_filter: Column) -> DataFrame:
    """Read files by header name and infer one type per column.

    A column's type is the first of bigint, double, timestamp and string that
    all of its non-null values parse as; a column without values is string.
    One row per column name: column_name, inferred_type, non_null, null_count.
    """
    src = landing.filter(path_filter)
    heads = (src.join(first_lines(src), "path")
             .filter(F.col("line_no") == F.col("_header_no"))
             .select("path", header_names(F.col("line")).alias("names")))
    rows = data_lines(src).select("path", "fields").join(heads, "path")
    cells = rows.select(F.posexplode("names").alias("i", "column_name"), "fields").select(
        "column_name",
        F.when(F.col("i") < F.size("fields"), F.element_at("fields", F.col("i") + 1)).alias("v"))
    v = F.col("v")
    is_ts = v.rlike(TIMESTAMP_TEXT) & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    stats = cells.groupBy("column_name").agg(
        F.count("v").alias("non_null"),
        F.count(F.when(v.isNull(), 1)).alias("null_count"),
        F.bool_and(v.isNull() | v.rlike(BIGINT_TEXT)).alias("_all_bigint"),
        F.bool_and(v.isNull() | v.rlike(DOUBLE_TEXT)).alias("_all_double"),
        F.bool_and(v.isNull() | is_ts).alias("_all_ts"))
    inferred = (F.when(F.col("non_null") == 0, F.lit("string"))
                .when(F.col("_all_bigint"), F.lit("bigint"))
                .when(F.col("_all_double"), F.lit("double"))
                .when(F.col("_all_ts"), F.lit("timestamp"))
                .otherwise(F.lit("string")))
    return stats.select("column_name", inferred.alias("inferred_type"), "non_null", "null_count")
