"""Per-file type inference report for CSV columns.

The loads read every cell as a string and cast it explicitly. This report shows what schema
inference would do instead, and which source columns are clean enough for a stricter type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, posexplode, when

from starmart.functions.numbers import is_integer, is_number
from starmart.plans.banking.archive import clean_header
from starmart.sources.csv_files import parse_header, extract_fields, explode_records

# Ordered from narrowest to widest. Within a file, a column takes the widest type among its cells.
TYPES = ("empty", "integer", "decimal", "text")
LEADING_ZERO_PATTERN = r"\A *+[+-]?+0[0-9]"


def infer_column_types(bank_files: DataFrame, loan_files: DataFrame) -> DataFrame:
    """Count the non-empty files containing each source column, in total and by inferred type.

    `zeros_lost` counts the cells, such as IDs and zip codes, that would lose their leading zeros
    because their column is inferred as numeric in that file.
    """
    file_text = col("file_text")
    cell = col("cell")
    column_type_rank = col("width")
    cells = _explode_cells(bank_files, "bank", clean_header(file_text)).unionByName(
        _explode_cells(loan_files, "loan", parse_header(file_text))
    )
    cell_type_rank = (
        when(cell.isNull(), TYPES.index("empty"))
        .when(is_integer(cell), TYPES.index("integer"))
        .when(is_number(cell), TYPES.index("decimal"))
        .otherwise(TYPES.index("text"))
    )
    per_file = cells.groupBy("source", "file_id", "column_name").agg(
        F.max(cell_type_rank).alias("width"),
        count_if(cell.rlike(LEADING_ZERO_PATTERN)).alias("padded_cells"),
    )
    zeros_lost = when(
        column_type_rank < TYPES.index("text"), col("padded_cells")
    ).otherwise(0)
    return per_file.groupBy("source", "column_name").agg(
        count("*").alias("file_count"),
        *(
            count_if(column_type_rank == rank).alias(f"{name}_files")
            for rank, name in enumerate(TYPES)
        ),
        F.sum(zeros_lost).alias("zeros_lost"),
    )


def _explode_cells(files: DataFrame, source: str, header: Column) -> DataFrame:
    records = explode_records(files.withColumn("header", header), ["file_id", "header"])
    exploded = records.select("*", posexplode("header").alias("index", "column_name"))
    cells = extract_fields(exploded, {"cell": col("index")})
    return cells.select(lit(source).alias("source"), "file_id", "column_name", "cell")
