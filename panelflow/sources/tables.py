"""Declared schemas of the input tables and a reader that enforces them.

Each table is stored as Parquet at ``<data_dir>/<name>.parquet``. The reader checks that every
declared column is present, casts it to its declared type and lets extra columns pass through, so
an upstream schema change fails loudly instead of producing silent NULLs. Reading the Parquet
footer is a metadata operation; column pruning and filter pushdown still reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QTY = T.DecimalType(18, 3)
MONEY = T.DecimalType(18, 2)
S = T.StringType()
D = T.DateType()
# Event times are stored without a zone and are read as such, independent of the session zone.
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def _list(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_struct(*fields))


SCHEMAS: dict[str, T.StructType] = {
    "order_header": _struct(
        ("order_id", S),
        ("order_type", S),
        ("sales_org", S),
        ("customer_po", S),
        ("created", D),
        ("guarantee_date", D),
        ("requested_date", D),
        ("sales_group", S),
        ("channel", S),
        ("division", S),
        ("delivery_block", S),
        ("credit_status", S),
        ("incoterm", S),
        ("terms_po", S),
        ("partners", _list(("line_no", S), ("role", S), ("customer_id", S))),
        ("changed_at", TS),
    ),
    "order_item": _struct(
        ("order_id", S),
        ("line_no", S),
        ("material_id", S),
        ("quantity", QTY),
        ("sales_unit", S),
        ("net_value", MONEY),
        ("rejection_code", S),
        ("plant", S),
        ("line_po", S),
        ("schedule", _list(("sequence", S), ("scheduled", D))),
        ("changed_at", TS),
    ),
    "customer_master": _struct(
        ("customer_id", S),
        ("name", S),
        ("search_term", S),
        ("search_term_2", S),
        ("region", S),
    ),
    "doc_flow": _struct(
        ("order_id", S),
        ("line_no", S),
        ("target_id", S),
        ("target_line", S),
        ("target_type", S),
        ("created_at", TS),
    ),
    "delivery": _struct(
        ("delivery_id", S),
        ("created", D),
        ("goods_issue", D),
        ("movement_status", S),
        ("items", _list(("line_no", S), ("quantity", QTY))),
        (
            "transports",
            _list(("transport_id", S), ("created", S), ("transport_type", S), ("mode", S)),
        ),
    ),
    "billing_header": _struct(
        ("billing_id", S), ("billing_type", S), ("billed", D), ("currency", S)
    ),
    "billing_cancellation": _struct(("billing_id", S), ("cancelled_id", S)),
    "material": _struct(
        ("material_id", S),
        ("material_type", S),
        ("base_unit", S),
        ("volume", QTY),
        ("volume_unit", S),
        ("gross_weight", QTY),
        ("net_weight", QTY),
        ("weight_unit", S),
        ("texts", _list(("language", S), ("text", S))),
        ("units", _list(("unit", S), ("numerator", QTY), ("denominator", QTY))),
        ("plants", _list(("plant", S), ("stock_policy", S), ("abc_class", S))),
        ("sales", _list(("sales_org", S), ("channel", S), ("min_order_qty", QTY))),
        (
            "characteristics",
            _list(("characteristic", S), ("class_type", S), ("code", S), ("code_text", S)),
        ),
    ),
    "material_class": _struct(
        ("material_id", S),
        ("level_1", S),
        ("level_2", S),
        ("level_3", S),
        ("level_4", S),
        ("level_5", S),
        ("component", S),
        ("component_text", S),
    ),
    "stock": _struct(("material_id", S), ("plant", S), ("location", S), ("quantity", QTY)),
    "export_line": _struct(
        ("order_id", S),
        ("line_no", S),
        ("credit", S),
        ("production_state", S),
        ("goods_issued", S),
        ("booking", S),
        ("vessel", S),
        ("ordered_m3", T.DoubleType()),
        ("to_produce_m3", T.DoubleType()),
        ("voyage_start", S),
        ("window_start", S),
        ("committed", S),
        ("customer_name", S),
        ("destination", S),
    ),
    "shipment_equipment": _struct(
        ("reservation_id", S),
        ("booking", S),
        ("vessel", S),
        ("voyage_start", S),
        ("equipment_type", S),
        ("units", T.LongType()),
        ("unit_capacity_m3", QTY),
    ),
    # Customs measures arrive as text and are coerced by the customs operators.
    "customs_line": _struct(
        ("month", S),
        ("tax_id", S),
        ("party", S),
        ("brand", S),
        ("variety", S),
        ("destination", S),
        ("family", S),
        ("subfamily", S),
        ("tariff_code", S),
        ("description", S),
        ("unit", S),
        ("transport_mode", S),
        ("customs_office", S),
        ("declaration_id", T.LongType()),
        ("quantity", S),
        ("net_kg", S),
        ("volume_m3", S),
        ("fob_usd", S),
    ),
    "code_text": _struct(("domain", S), ("code", S), ("language", S), ("text", S)),
}


class MissingColumnError(ValueError):
    """An input table lacks a column its declared schema requires."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Checks ``df`` against the declared schema of ``name`` and casts the declared columns.

    Declared columns come first, in declared order; undeclared columns follow unchanged.
    """
    schema = SCHEMAS[name]
    present = {f.name.lower(): f for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks required columns {missing}")
    declared = []
    for field in schema.fields:
        actual = present[field.name.lower()]
        col = F.col(f"`{actual.name}`")
        if actual.dataType != field.dataType:
            col = col.cast(field.dataType)
        declared.append(col.alias(field.name))
    names = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{f.name}`") for f in df.schema.fields if f.name.lower() not in names]
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads one input table from ``data_dir`` with its declared schema enforced.

    The table is ``<data_dir>/<name>.parquet`` (a file or a folder of files) or, failing that,
    a folder ``<data_dir>/<name>``.
    """
    try:
        df = spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}")
    return conform(df, name)


class Tables:
    """Lazy access to the input tables of one data folder, read once per name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
