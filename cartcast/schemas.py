"""Declared schemas of the raw tables.

Raw values stay text as delivered, except the integer keys.  Reading with a
declared schema (never inference) keeps types stable across files and lets the
scan prune columns.
"""

from pyspark.sql.types import LongType, StringType, StructField, StructType


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ACTION_LOG = StructType(
    [StructField("user_id", StringType(), True), StructField("sku_id", LongType(), True)]
    + _text("time", "model_id", "type", "cate", "brand")
)
SHOPPERS = StructType(
    [StructField("user_id", LongType(), True)] + _text("age", "sex", "user_lv_cd", "user_reg_tm")
)
CATALOGUE = StructType(
    [StructField("sku_id", LongType(), True)] + _text("a1", "a2", "a3", "cate", "brand")
)
REVIEW_SNAPSHOTS = StructType(
    [StructField("dt", StringType(), True), StructField("sku_id", LongType(), True)]
    + _text("comment_num", "has_bad_comment", "bad_comment_rate")
)
SUBMITTED_PICKS = StructType(
    [StructField("user_id", LongType(), True), StructField("sku_id", LongType(), True)]
)

RAW_SCHEMAS = {
    "action_log": ACTION_LOG,
    "shoppers": SHOPPERS,
    "catalogue": CATALOGUE,
    "review_snapshots": REVIEW_SNAPSHOTS,
    "submitted_picks": SUBMITTED_PICKS,
    "revised_picks": SUBMITTED_PICKS,
}
PROFILED_TABLES = ("action_log", "shoppers", "catalogue", "review_snapshots")


def all_text(schema: StructType) -> StructType:
    """The same columns as text, the layout of comma-delimited raw files."""
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])
