"""Explicit schemas and readers for the replicated ERP tables.

Every table is one Parquet dataset under a root folder (``<root>/<name>.parquet``).
Reading with an explicit schema keeps types stable (money ``decimal(18,2)``,
quantities ``decimal(18,4)``, quotes ``decimal(21,9)``) and lets Spark prune
columns and push filters into the scan.  Code columns (ids and enumerations)
are trimmed on read because the source pads a few of them with spaces; free
text (names, memos, histories) is left byte for byte.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
QTY = DecimalType(18, 4)
RATE = DecimalType(21, 9)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, TS, L, I, B = StringType(), DateType(), TimestampType(), LongType(), IntegerType(), BooleanType()

SCHEMAS: dict[str, StructType] = {
    "partners": _schema(
        ("partner_id", S), ("legal_name", S), ("trade_name", S), ("tax_id", S), ("email", S),
        ("status", S), ("is_customer", B), ("is_supplier", B), ("changed_at", TS),
    ),
    "products": _schema(
        ("product_id", S), ("description", S), ("unit", S), ("group_id", S), ("subgroup_id", S),
        ("ingredient_id", S), ("type", S), ("status", S),
    ),
    "invoices": _schema(
        ("invoice_id", L), ("branch_id", S), ("customer_id", S), ("seller_id", S), ("operation_id", S),
        ("direction", S), ("status", S), ("issue_date", D), ("dispatch_date", D), ("total", MONEY),
        ("changed_at", TS),
    ),
    "invoice_lines": _schema(
        ("invoice_id", L), ("line_no", I), ("product_id", S), ("order_id", S), ("quantity", QTY),
        ("unit_price", QTY),
    ),
    "operation_rules": _schema(("rule_set", S), ("operation_id", S), ("sign", S)),
    "installments": _schema(
        ("installment_id", L), ("side", S), ("title_id", L), ("invoice_id", L), ("number", I),
        ("branch_id", S), ("partner_id", S), ("seller_id", S), ("doc_type", S), ("doc_number", S),
        ("doc_series", S), ("issue_date", D), ("due_date", D), ("amount", MONEY), ("status", S),
        ("memo", S), ("index_id", S), ("quote_branch_id", S), ("quote_date", D), ("changed_at", TS),
    ),
    "settlements": _schema(
        ("settlement_id", L), ("side", S), ("installment_id", L), ("branch_id", S), ("paid_date", D),
        ("principal", MONEY), ("fine", MONEY), ("interest", MONEY), ("discount", MONEY),
        ("surcharge", MONEY), ("complement", MONEY), ("status", S), ("quote_date", D),
        ("changed_at", TS),
    ),
    "quotes": _schema(("branch_id", S), ("index_id", S), ("quote_date", D), ("value", RATE)),
    "entries": _schema(
        ("entry_id", L), ("branch_id", S), ("entry_date", D), ("origin", S), ("book", S),
        ("document", S), ("doc_series", S), ("doc_branch_id", S), ("partner_id", S),
        ("amount", MONEY), ("history", S), ("changed_at", TS),
    ),
    "postings": _schema(
        ("posting_id", L), ("entry_id", L), ("branch_id", S), ("entry_date", D), ("plan_id", S),
        ("account_id", S), ("dc", S), ("amount", MONEY), ("history_code", S), ("centre_id", S),
        ("changed_at", TS),
    ),
    "accounts": _schema(("account_id", S), ("plan_id", S), ("description", S), ("level", I)),
    "stock_history": _schema(
        ("branch_id", S), ("product_id", S), ("control_type", S), ("position_date", D),
        ("quantity", QTY), ("changed_at", TS),
    ),
    "sales_orders": _schema(
        ("order_id", S), ("branch_id", S), ("customer_id", S), ("seller_id", S), ("order_date", D), ("status", S),
        ("origin", S), ("total", MONEY), ("changed_at", TS),
        ("lines", ArrayType(_schema(("product_id", S), ("quantity", QTY), ("unit_price", QTY)))),
    ),
    "purchase_orders": _schema(
        ("purchase_order_id", L), ("branch_id", S), ("number", I), ("supplier_id", S), ("order_date", D),
        ("expected_date", D), ("status", S), ("total", MONEY), ("note", S), ("approval", BinaryType()), ("changed_at", TS),
        ("lines", ArrayType(_schema(("product_id", S), ("ordered", QTY), ("received", QTY), ("unit_price", QTY)))),
        ("schedule", ArrayType(_schema(("schedule_id", L), ("due_date", D), ("amount", MONEY)))),
        ("invoiced", ArrayType(
            _schema(("inbound_id", L), ("line_no", I), ("product_id", S), ("quantity", QTY), ("net_price", QTY))
        )),
    ),
    "posting_replica": _schema(
        ("posting_id", L), ("entry_id", L), ("entry_date", D), ("account_id", S), ("dc", S), ("amount", MONEY),
        ("changed_at", TS),
    ),
    "partner_changes": _schema(
        ("change_id", L), ("partner_id", S), ("changed_at", TS), ("fields", ArrayType(S)), ("legal_name", S),
        ("trade_name", S), ("tax_id", S), ("email", S), ("status", S),
    ),
}

# Identifier and enumeration columns, trimmed of surrounding spaces on read.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "partners": ("partner_id", "status"),
    "products": ("product_id", "unit", "group_id", "subgroup_id", "ingredient_id", "type", "status"),
    "invoices": ("branch_id", "customer_id", "seller_id", "operation_id", "direction", "status"),
    "invoice_lines": ("product_id",),
    "operation_rules": ("rule_set", "operation_id", "sign"),
    "installments": (
        "side", "branch_id", "partner_id", "seller_id", "doc_type", "status", "index_id",
        "quote_branch_id",
    ),
    "settlements": ("side", "branch_id", "status"),
    "quotes": ("branch_id", "index_id"),
    "entries": ("branch_id", "origin", "book", "doc_branch_id", "partner_id"),
    "postings": ("branch_id", "plan_id", "account_id", "dc", "history_code", "centre_id"),
    "accounts": ("account_id", "plan_id"),
    "stock_history": ("branch_id", "product_id", "control_type"),
    "sales_orders": ("branch_id", "customer_id", "seller_id", "status", "origin"),
    "purchase_orders": ("branch_id", "supplier_id", "status"),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _trimmed(name: str, schema: StructType) -> list[Column]:
    codes = set(CODE_COLUMNS.get(name, ()))
    return [F.trim(F.col(f.name)).alias(f.name) if f.name in codes else F.col(f.name) for f in schema]


def trim_codes(df: DataFrame, name: str) -> DataFrame:
    """``df`` (with the columns of table ``name``) with its code columns trimmed."""
    return df.select(*_trimmed(name, SCHEMAS[name]))


def read_table(spark: SparkSession, root: str, name: str, trim_codes: bool = True) -> DataFrame:
    """Read one table under ``root`` with its explicit schema, codes trimmed."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(root, name))
    return df.select(*_trimmed(name, schema)) if trim_codes else df


# Session setting that declares the tables' codes already trimmed (for example
# tables written by the landing job).  Codes are then read as stored, so
# predicates on them (``side = 'AR'``, ``plan_id = '1'``) reach the Parquet scan.
CODES_TRIMMED_CONF = "granary.codes.trimmed"


class Tables:
    """Lazy access to every table under one root folder: ``Tables(spark, root).installments``.

    Codes are trimmed on read unless ``trim_codes`` is False or the session
    sets ``granary.codes.trimmed`` to ``true``.
    """

    def __init__(self, spark: SparkSession, root: str, trim_codes: bool | None = None):
        self.spark = spark
        self.root = root
        if trim_codes is None:
            trim_codes = spark.conf.get(CODES_TRIMMED_CONF, "false").lower() != "true"
        self.trim_codes = trim_codes

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name, trim_codes=self.trim_codes)
        raise AttributeError(name)

    def raw(self, name: str) -> DataFrame:
        """The table exactly as stored, codes untrimmed."""
        return read_table(self.spark, self.root, name, trim_codes=False)
