"""Declared schemas of the stored tables, and a reader that binds columns by name.

A table is stored as ``<data_dir>/<name>.parquet`` (a file or a folder of part files).
Reading goes through :func:`read_table`, which checks that every declared column is
present, casts each one to its declared type and keeps any extra columns at the end.
Casting a column to the type it already has is removed by Catalyst, so filters and
column pruning still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The 23 bureau features of a credit applicant, in the order of the entry form.
CREDIT_FEATURES = [
    "ExternalRiskEstimate",
    "MSinceOldestTradeOpen",
    "MSinceMostRecentTradeOpen",
    "AverageMInFile",
    "NumSatisfactoryTrades",
    "NumTrades60Ever2DerogPubRec",
    "NumTrades90Ever2DerogPubRec",
    "PercentTradesNeverDelq",
    "MSinceMostRecentDelq",
    "MaxDelq2PublicRecLast12M",
    "MaxDelqEver",
    "NumTotalTrades",
    "NumTradesOpeninLast12M",
    "PercentInstallTrades",
    "NumRevolvingTradesWBalance",
    "NumInstallTradesWBalance",
    "MSinceMostRecentInqexcl7days",
    "NumInqLast6M",
    "NumInqLast6Mexcl7days",
    "NetFractionRevolvingBurden",
    "NetFractionInstallBurden",
    "NumBank2NatlTradesWHighUtilization",
    "PercentTradesWBalance",
]

_FEATURE_DDL = ", ".join(f"{name} int" for name in CREDIT_FEATURES)

SCHEMAS_DDL = {
    "shop_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz"
    ),
    "order_lines": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(12,2), freight_value decimal(12,2)"
    ),
    "payments": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value decimal(12,2)"
    ),
    "reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "shoppers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "passengers": (
        "PassengerId bigint, Survived int, Pclass int, Name string, Sex string, Age double, "
        "SibSp int, Parch int, Ticket string, Fare double, Cabin string, Embarked string"
    ),
    "applicants": f"applicant_id bigint, {_FEATURE_DDL}, RiskPerformance string",
    "score_requests": f"request_id bigint, submitted_at timestamp_ntz, channel string, {_FEATURE_DDL}",
    "request_outcomes": "request_id bigint, observed_at timestamp_ntz, outcome string",
}

MARKETPLACE_TABLES = ["shop_orders", "order_lines", "payments", "reviews", "products", "sellers", "shoppers"]


_SIMPLE_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _parse_type(text: str) -> DataType:
    text = text.strip()
    if text.startswith("decimal(") and text.endswith(")"):
        precision, scale = text[len("decimal(") : -1].split(",")
        return DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[text]


def _split_ddl(ddl: str) -> list[str]:
    parts, depth, cur = [], 0, []
    for ch in ddl:
        if ch == "(":
            depth += 1
        elif ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    parts.append("".join(cur))
    return [p.strip() for p in parts if p.strip()]


def schema_of(name: str) -> StructType:
    """The declared schema of a stored table (built without a running session)."""
    fields = []
    for item in _split_ddl(SCHEMAS_DDL[name]):
        col, typ = item.split(" ", 1)
        fields.append(StructField(col, _parse_type(typ), True))
    return StructType(fields)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class MissingColumnsError(ValueError):
    """Raised when an input lacks declared columns; names the table and every missing column."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table}: missing column(s) {', '.join(self.missing)}")


def conform(df: DataFrame, name: str, keep_extra: bool = False) -> DataFrame:
    """Bind ``df`` to the declared schema of ``name`` by column name.

    Fails naming every missing column. Columns are cast to the declared types and put
    in declared order; extra columns are dropped unless ``keep_extra``.
    """
    schema = schema_of(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(name, missing)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols += [F.col(c) for c in df.columns if c not in declared]
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table and bind it to its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
