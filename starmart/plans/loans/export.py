"""Export cleaned loan data in the source's wide format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from starmart.operators.columns import named
from starmart.operators.reshape import pivot_sum
from starmart.plans.loans.sheet import CELL_HEADERS, FACT_METRICS, QUARTERS
from starmart.plans.schema import FACT_STUDENT_LOAN, LOAN_MEASURES
from starmart.sources.csv_files import read_csv, write_csv

ID_HEADER = "OPE ID"

# Maps each exported header to its quarter and fact measure.
EXPORTED_CELLS = {
    f"{metric} Q{quarter}": (quarter, measure)
    for quarter in QUARTERS
    for metric, measure in FACT_METRICS.items()
}
CELL_TYPES = {
    header: FACT_STUDENT_LOAN.field(measure).dtype
    for header, (_, measure) in EXPORTED_CELLS.items()
}


def write_sheet(quarters: DataFrame, path: str) -> None:
    """Write one CSV row per school id, leaving missing or overflowing values empty."""
    # Sum counts as decimals so an intermediate overflow cannot make the result depend on row order.
    decimal_measures = {name: col(name).cast("decimal(21,2)") for name in LOAN_MEASURES}
    pivoted = pivot_sum(
        quarters.withColumns(decimal_measures), ["ope_id"], "quarter_n", EXPORTED_CELLS
    )
    measure_columns = (
        named(header).try_cast(dtype).alias(header)
        for header, dtype in CELL_TYPES.items()
    )
    write_csv(pivoted.select(col("ope_id").alias(ID_HEADER), *measure_columns), path)


def read_exported_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported sheet with typed measures, using the landing table's column names."""
    column_types = {ID_HEADER: "string", **CELL_TYPES}
    schema = StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
    )
    name_by_header = {header: name for name, header in CELL_HEADERS.items()}
    measure_columns = (
        named(header).alias(name_by_header[header]) for header in CELL_TYPES
    )
    # Exported ids are never null, so a null from the CSV reader was originally an empty string.
    ope_id = coalesce(named(ID_HEADER), lit("")).alias("ope_id")
    return read_csv(spark, path, schema).select(ope_id, *measure_columns)
