"""Parse the lines of CSV files with headers into typed rows.

Input rows have ``line_id``, ``file_name``, ``line_no`` (1 for the header) and ``line_text``. Each line is
validated independently, so a malformed line never affects another and a file can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_overlap,
    col,
    count_if,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from fraudsieve.functions import csv_fields
from fraudsieve.functions.sqltext import quoted
from fraudsieve.functions.vectors import all_elements_finite, unpack
from fraudsieve.layout import Layout
from fraudsieve.operators.lookups import look_up

HEADER = "header"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")
MAX_BROADCAST_HEADERS = 20_000


def classify_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Assign each line a ``status``, with typed columns if accepted, or its raw text and a ``reason`` if quarantined."""
    text = col("line_text")
    numbers = col("numbers")
    status = col("status")
    is_data = (col("line_no") != 1) & csv_fields.is_valid_labelled_line(
        text, layout.width
    )
    classified = lines.withColumn(
        "numbers", when(is_data, csv_fields.parse_numeric_fields(text))
    ).withColumn(
        "status",
        when(col("line_no") == 1, HEADER)
        .when(all_elements_finite(numbers), ACCEPTED)
        .otherwise(QUARANTINED),
    )
    return classified.select(
        *LINEAGE_COLUMNS,
        "status",
        when(
            status == QUARANTINED, csv_fields.get_rejection_reason(text, layout.width)
        ).alias("reason"),
        when(status != ACCEPTED, text).alias("line_text"),
        when(status == ACCEPTED, numbers).alias("numbers"),
    ).selectExpr(
        *LINEAGE_COLUMNS,
        "status",
        "reason",
        "line_text",
        *unpack("numbers", layout.features),
        f"int(numbers[{layout.width}]) AS {quoted(layout.label)}",
    )


def count_per_file(classified: DataFrame, layout: Layout) -> DataFrame:
    """Count the accepted, fraud, normal and quarantined lines in each file."""
    return classified.groupBy("file_name").agg(
        count_if(col("status") == ACCEPTED).alias("total_records"),
        count_if(layout.label_column() == 1).alias("fraud_cases"),
        count_if(layout.label_column() == 0).alias("normal_cases"),
        count_if(col("status") == QUARANTINED).alias("quarantined_lines"),
    )


def infer_column_types(
    lines: DataFrame, max_broadcast_headers: int = MAX_BROADCAST_HEADERS
) -> DataFrame:
    """Infer each file's column types from all lines whose field count matches the header.

    Lines are pre-aggregated by type signature (the kinds of their fields), and only those counts are joined
    to the headers. A line with no numeric field retains its values, since it may be a repeated header. The
    header's own signature adds nothing to the counts, but keeps header-only files in the result.
    """
    parsed = lines.select(
        "file_name",
        "line_no",
        csv_fields.parse_fields(col("line_text")).alias("fields"),
    )
    headers = parsed.filter(col("line_no") == 1).select(
        "file_name", col("fields").alias("names")
    )

    kinds = col("kinds")
    has_number = arrays_overlap(kinds, lit([csv_fields.INTEGER, csv_fields.DOUBLE]))
    signature_counts = (
        parsed.withColumn("kinds", transform("fields", csv_fields.field_kind))
        .groupBy("file_name", "kinds", when(~has_number, col("fields")).alias("words"))
        .agg(count_if(col("line_no") != 1).alias("lines"))
    )

    signature = struct("kinds", "words")
    joined = look_up(
        signature_counts,
        headers,
        ["file_name"],
        salt_by=signature,
        max_broadcast_rows=max_broadcast_headers,
    )
    is_data = (array_size(kinds) == array_size("names")) & ~col("words").eqNullSafe(
        col("names")
    )
    data_kinds = when(is_data & (col("lines") > 0), kinds).alias("kinds")
    exploded = joined.select(
        "file_name",
        data_kinds,
        "lines",
        posexplode("names").alias("index", "column_name"),
    )
    kind = get("kinds", "index")

    def count_values(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")).otherwise(0))

    widest_kind = F.max(kind)
    inferred_type = when(widest_kind == csv_fields.INTEGER, "integer").when(
        widest_kind == csv_fields.DOUBLE, "double"
    )
    return exploded.groupBy(
        "file_name", (col("index") + 1).alias("column_pos"), "column_name"
    ).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        count_values(kind != csv_fields.EMPTY).alias("filled_values"),
        count_values(kind == csv_fields.EMPTY).alias("empty_values"),
    )
