"""Lossless monthly CSV exports of the star schema for reporting tools."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.retail import STORE_COL
from tillhouse.schemas import MONEY, RATIO
from tillhouse.storage.files import Location
from tillhouse.storage.scratch import ScratchSpace
from tillhouse.storage.table import Field, Table

EXTRACT_TABLE = Table(
    "order_extract",
    (
        Field("date_key", "int"),
        Field(STORE_COL),
        Field("channel"),
        Field("state"),
        Field("items", "int"),
        Field("total_usd", MONEY),
        Field("discount_amount_usd", MONEY),
        Field("net_revenue", MONEY),
        Field("discount_depth", RATIO),
        Field("full_date", "date"),
        Field("month_name"),
        Field("is_online", "boolean"),
    ),
)

ROWS_PER_FILE = 1_000_000
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
# Nulls are written as unquoted empty fields and empty strings as "". The reader distinguishes them only
# if nullValue is a different string; one with leading spaces cannot collide with trimmed values.
_UNUSED_NULL_MARKER = "  null"


def export_star_schema(
    output_dir: str, dim_date: DataFrame, dim_store: DataFrame, fact_df: DataFrame
) -> str:
    """Write the denormalized fact table as CSV, partitioned by month, and return the export path.

    The path is the same for every export to `output_dir`. A new export is written to a staging directory
    and moved into place only once complete. The previous export is archived under `_earlier` for rollback.
    """
    spark = fact_df.sparkSession
    export_id = uuid4().hex
    staging_dir = Location(spark, f"{output_dir}/_staged/{export_id}")
    current_dir = Location(spark, f"{output_dir}/{EXTRACT_TABLE.name}")
    with ScratchSpace(spark) as scratch:
        # dim_date has one row per day, so it is always safe to broadcast; dim_store is size-checked first.
        denormalized_df = fact_df.join(F.broadcast(dim_date), "date_key", "left").join(
            scratch.lookup(dim_store).rows, STORE_COL, "left"
        )
        export_df = EXTRACT_TABLE.conform(denormalized_df).withColumn(
            "month", F.expr("date_key div 100")
        )
        export_df.write.partitionBy("month").option(
            "maxRecordsPerFile", ROWS_PER_FILE
        ).csv(
            staging_dir.path,
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **_CSV_OPTIONS,
        )
    if current_dir.exists():
        Location(spark, f"{output_dir}/_earlier").make_folder()
        current_dir.move_to(f"{output_dir}/_earlier/{export_id}")
    staging_dir.move_to(current_dir.path)
    return current_dir.path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the export at `path`. Multiline CSV files are not splittable, but the row limit keeps them small."""
    reader = spark.read.schema(EXTRACT_TABLE.ddl)
    df = reader.csv(
        path,
        multiLine=True,
        nullValue=_UNUSED_NULL_MARKER,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )
    return df.select(EXTRACT_TABLE.columns)
