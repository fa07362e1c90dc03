"""CSV readers for any file system that Spark supports, including object stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillstream.functions.numbers import parse_as_type
from tillstream.operators.joins import lookup_join
from tillstream.schemas import TableSpec
from tillstream.sources.filesystem import StoragePath
from tillstream.sources.scratch import materialize


def scan_csv(
    spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a common header into the table's schema.

    Columns are matched by exact header name, using the first of any duplicates. Extra columns are
    ignored and missing ones are null. An unparseable number or a mismatched file header fails the
    job. Use `read_deliveries` for files that need line-by-line validation. With `multi_line`, quoted
    fields may contain line breaks, but the files are no longer splittable.
    """
    csv_options = {"sep": spec.separator, "escape": '"', "multiLine": multi_line}
    header = list(spark.read.csv(path, **csv_options).first() or [])
    names_by_index = {
        header.index(name): name
        for name in map(spec.header_of, spec.columns)
        if name in header
    }
    # Spark column names are case-insensitive, so give unused columns unique placeholder names.
    # With column pruning, only the selected columns are validated against each file's header.
    schema = StructType(
        [
            StructField(names_by_index.get(i, f"_unwanted_{i}"), StringType())
            for i in range(len(header))
        ]
    )
    reader = spark.read.option("columnPruning", True)
    raw_df = reader.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST", **csv_options
    )
    typed_columns = []
    for name, dtype in spec.columns.items():
        raw_expr = (
            f"`{spec.header_of(name)}`"
            if spec.header_of(name) in header
            else "string(NULL)"
        )
        parse_error = F.expr(
            f"if({raw_expr} IS NULL, NULL, raise_error('unreadable {name}: ' || {raw_expr}))"
        )
        typed_columns.append(
            F.coalesce(parse_as_type(raw_expr, dtype), parse_error).alias(name)
        )
    return raw_df.select(*typed_columns)


def read_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the CSV files under `source_dir` as numbered lines with the `staged_lines` schema.

    Each delivery is a subdirectory named after its ID; top-level files belong to delivery 0. A file's
    modification time is used as its delivery time. Large files are read in splits, and each split's
    line numbers are offset by the line count of the preceding splits.
    """
    source_path = StoragePath(spark, source_dir)
    text_df = spark.read.text(
        str(source_path), lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    # Materialize so that both uses below see the same row IDs.
    lines_df = materialize(
        text_df.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_modification_time").alias("delivered_at"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "lines",
    )
    file_window = Window.partitionBy("path").orderBy("split")
    parent_dir = F.regexp_extract("path", r"([^/]*)/[^/]*\z", 1)
    depth = F.size(F.split("path", "/+"))
    delivery_id = F.when(depth == source_path.depth() + 1, F.lit(0)).otherwise(
        parent_dir.try_cast("bigint")
    )
    path_error = F.raise_error(
        F.concat(F.lit("not in a numbered delivery folder: "), "path")
    )
    splits_df = (
        lines_df.groupBy("path", "split")
        .agg(F.count("*").alias("size"), F.max("row").alias("last_row"))
        .select(
            "path",
            "split",
            F.coalesce(delivery_id, path_error).alias("delivery_id"),
            F.substring_index("path", "/", -1).alias("file_name"),
            (F.sum("size").over(file_window) - F.col("last_row")).alias("shift"),
        )
    )
    line_no = (F.col("row") + F.col("shift")).alias("line_no")
    return lookup_join(lines_df, splits_df, ["path", "split"]).select(
        "delivery_id", "file_name", line_no, "line", "delivered_at"
    )
