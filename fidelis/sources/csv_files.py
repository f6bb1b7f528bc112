"""Reading uploaded CSV files into typed DataFrames, in file order and at any size.

Files are read in byte ranges as plain lines. Each range counts its quotes; the
sums over the ranges before tell every line whether it begins inside a quoted
field, so lines that belong to one record are joined wherever a range ends. Each
file's fields are mapped by its own header, so files may order, add or omit columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fidelis.session import materialize
from fidelis.sources.csv_lines import (
    BOM_PATTERN,
    DATE_PATTERN,
    FLOAT_PATTERN,
    INT_PATTERN,
    NULL_TOKENS,
    as_date,
    parse_uploads,
    split_fields,
)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the CSV files at ``path``: file, line_no of its first line from 0, line (its text).

    A record that spans lines keeps its line breaks. The lines after a quote that is never closed
    stay single lines, so a damaged file never becomes one huge record.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("place"),  # ascends within a range
        F.col("value").alias("line"),
        (F.length("value") - F.length(F.replace(F.col("value"), F.lit('"'), F.lit("")))).alias("quotes"),
    )
    ranges = Window.partitionBy("file", "start").orderBy("place")
    lines = lines.withColumn("at", F.row_number().over(ranges) - 1).withColumn(
        "odd", (F.sum("quotes").over(ranges) - F.col("quotes")) % 2 == 1  # quotes before the line, in its range
    )
    # One row per range, and what the ranges before it add up to.
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file")

    def up_to(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0))

    per_range = lines.groupBy("file", "start").agg(
        F.count(F.lit(1)).alias("n"), F.sum("quotes").alias("quotes"),
        F.max(F.when(~F.col("odd"), F.col("at"))).alias("last_even"), F.max(F.when(F.col("odd"), F.col("at"))).alias("last_odd"),
    ).select(
        "file", "start", "last_even", "last_odd", up_to(F.col("n")).alias("lines_before"),
        (up_to(F.col("quotes")) % 2 == 1).alias("inside"), (F.sum("quotes").over(whole) % 2 == 1).alias("never_closed"),
    )
    last_begin = F.col("lines_before") + F.when(F.col("inside"), F.col("last_odd")).otherwise(F.col("last_even"))
    per_range = per_range.select(
        F.col("file").alias("_file"), F.col("start").alias("_start"), "lines_before", "inside", "never_closed",
        F.max(last_begin).over(earlier).alias("begun_before"), F.max(last_begin).over(whole).alias("last_begun"),
    )
    line_no = F.col("lines_before") + F.col("at")
    begins = F.col("odd") == F.col("inside")  # an even number of quotes stands before it
    lines = lines.join(per_range, (F.col("file") == F.col("_file")) & (F.col("start") == F.col("_start"))).select(
        "file", "line", line_no.alias("line_no"),
        F.coalesce(F.max(F.when(begins, line_no)).over(ranges), F.col("begun_before")).alias("record"),
        (begins & (F.col("quotes") % 2 == 0)).alias("alone"), "never_closed", "last_begun",
    )
    single = F.col("alone") | (F.col("never_closed") & (F.col("record") == F.col("last_begun")))
    parts = lines.where(~single).groupBy("file", F.col("record").alias("line_no")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"], "\n").alias("line")
    )
    return lines.where(single).select("file", "line_no", "line").union(parts.select("file", "line_no", "line"))


def parse_files(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files at ``path``, split into fields and classified like stored uploads; ``upload_id`` is the file."""
    records = read_records(spark, path).select(
        F.col("file").alias("upload_id"), F.lit(None).cast("long").alias("source_id"), F.col("line_no").cast("int").alias("line_no"),
        "line", F.lit(None).cast("timestamp").alias("received_at"),
    )
    return parse_uploads(records)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of the CSV files at ``path`` (UTF-8, comma separated, header line).

    Columns are those of all headers, in order of first appearance by file name; a file without one gives
    nulls, as do fields missing at the end of a line. The standard missing-value tokens become nulls. A
    column is typed (integer, floating point, ISO date) only when every present value fits, else it is text.
    """
    parsed = materialize(parse_files(spark, path).where(F.col("status").isin("data", "ragged")))
    first_lines = read_records(spark, path).where("line_no = 0")
    headers = first_lines.select("file", split_fields(F.regexp_replace("line", f"{BOM_PATTERN}|\r$", "")).alias("header"))
    # One row per different header, not per file, reaches the driver.
    kinds = headers.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()
    names = list(dict.fromkeys(name for kind in kinds for name in kind["header"]))

    def value(name: str) -> Column:
        at = F.array_position("header", name).cast("int")
        found = F.when(at > 0, F.get("fields", at - 1))
        return F.when(~found.isin(*NULL_TOKENS), found).alias(name)

    cleaned = parsed.select(*[value(n) for n in names])
    checks = []
    for i, name in enumerate(names):
        v = F.col(f"`{name}`")
        checks += [
            F.count(v).alias(f"n{i}"),
            F.count_if(v.rlike(INT_PATTERN)).alias(f"int{i}"),
            F.count_if(v.rlike(FLOAT_PATTERN)).alias(f"float{i}"),
            F.count_if(v.rlike(DATE_PATTERN) & as_date(v).isNotNull()).alias(f"date{i}"),
        ]
    # One aggregate row decides every column's type.
    stats = cleaned.agg(*checks).first() if names else {}
    out = []
    for i, name in enumerate(names):
        v, n = F.col(f"`{name}`"), stats[f"n{i}"]
        if n and stats[f"int{i}"] == n:
            v = F.trim(v).try_cast("long")
        elif n and stats[f"float{i}"] == n:
            v = F.trim(v).try_cast("double")
        elif n and stats[f"date{i}"] == n:
            v = as_date(v)
        out.append(v.alias(name))
    return cleaned.select(*out)
