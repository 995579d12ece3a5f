"""Column names and schemas of the advertising tables.

The fact table is one flat, append-only table of daily spend per platform, account,
campaign, country and device.  It has no declared key: rows may repeat exactly.
"""

from pyspark.sql import types as T

DIMENSIONS = ["platform", "account", "campaign", "country", "device"]
MEASURES = ["spend", "clicks", "impressions", "conversions"]
COUNT_MEASURES = ["clicks", "impressions", "conversions"]
DATA_COLUMNS = ["date", *DIMENSIONS, *MEASURES]
LINEAGE_COLUMNS = ["load_date", "source_file_name"]
FACT_COLUMNS = [*DATA_COLUMNS, *LINEAGE_COLUMNS]

MONEY = T.DecimalType(38, 9)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        *[T.StructField(c, T.StringType()) for c in DIMENSIONS],
        T.StructField("spend", MONEY),
        *[T.StructField(c, T.LongType()) for c in COUNT_MEASURES],
        T.StructField("load_date", T.TimestampType()),
        T.StructField("source_file_name", T.StringType()),
    ]
)

RAW_FIELDS = ["date", *DIMENSIONS, *MEASURES]

# One data line of a CSV export, every field as text.
RAW_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in RAW_FIELDS],
    ]
)

# Revenue is not stored: each conversion is worth this much.
REVENUE_PER_CONVERSION = 100

# Scoring features of the serving ROAS model.
SERVING_CATEGORICALS = ["platform", "account", "country", "device"]
SERVING_NUMERICS = ["spend", "impressions"]
