"""Declared schemas of the twelve trading tables.

Ids are 64-bit, flags are booleans, amounts are doubles and times are timestamps without zone.
The schemas are written as DDL strings so that they read like the table descriptions.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "boolean": BooleanType(),
    "timestamp_ntz": TimestampNTZType(),
}

_DOCUMENT_COMMON = (
    "number string, merge_code string, type int, status int, settlement_type int, "
    "payment_term int, credit_days int, rate double, qty double, price double, "
    "additional_usd double, discount double, vat double, misc_cost double, subtotal double, "
    "total double, balance double, paid double, due_at timestamp_ntz, expected_at timestamp_ntz, "
    "approved_at timestamp_ntz, settled_at timestamp_ntz, acknowledged_at timestamp_ntz"
)

DDL: dict[str, str] = {
    "registry": (
        "entity_id bigint, kind string, code string, name string, group_id bigint, "
        "country_id bigint, email string, is_deleted boolean"
    ),
    "jobs": (
        "job_id bigint, code string, status int, customer_id bigint, vessel_id bigint, "
        "port_id bigint, trader_id bigint, delivery_start_at timestamp_ntz, "
        "created_at timestamp_ntz, is_deleted boolean"
    ),
    "fuel_lines": (
        "line_id bigint, job_id bigint, seller_id bigint, fuel_id bigint, grade_spec_id bigint, "
        "description string, unit int, trade_type int, qty_min double, qty_max double, "
        "is_lost boolean, is_booked boolean, is_nominated boolean, is_delivered boolean, "
        "is_cancelled boolean, cancel_type int, is_deleted boolean"
    ),
    "line_sellers": (
        "line_seller_id bigint, job_id bigint, line_id bigint, seller_id bigint, "
        "supplier_id bigint, currency_id bigint, rate double, is_deleted boolean"
    ),
    "margins": (
        "margin_id bigint, job_id bigint, line_seller_id bigint, currency_id bigint, rate double, "
        "buy_price double, buy_price_usd double, sell_price double, sell_price_usd double, "
        "margin double, is_deleted boolean"
    ),
    "nominations": (
        "nomination_id bigint, job_id bigint, line_seller_id bigint, grade_spec_id bigint, "
        "qty_min double, qty_max double, customer_credit_days int, seller_credit_days int, "
        "stem_at timestamp_ntz, booked_at timestamp_ntz, nominated_at timestamp_ntz, "
        "is_booked boolean, is_nominated boolean, is_deleted boolean"
    ),
    "deliveries": (
        "delivery_id bigint, line_id bigint, delivered_at timestamp_ntz, qty double, unit int, "
        "is_deleted boolean"
    ),
    "seller_invoices": (
        "id bigint, job_id bigint, line_id bigint, line_seller_id bigint, seller_id bigint, "
        "supplier_id bigint, counterparty_id bigint, currency_id bigint, "
        + _DOCUMENT_COMMON
        + ", invoiced_at timestamp_ntz, created_at timestamp_ntz, modified_at timestamp_ntz, "
        "is_deleted boolean"
    ),
    "customer_invoices": (
        "id bigint, job_id bigint, line_id bigint, line_seller_id bigint, margin_id bigint, "
        "currency_id bigint, "
        + _DOCUMENT_COMMON
        + ", created_at timestamp_ntz, modified_at timestamp_ntz, is_deleted boolean"
    ),
    "proformas": (
        "proforma_id bigint, side string, job_id bigint, line_id bigint, line_seller_id bigint, "
        "nomination_id bigint, number string, merge_code string, due_at timestamp_ntz, "
        "qty double, additional_usd double, vat double, subtotal double, total double, "
        "balance double, paid double, is_deleted boolean"
    ),
    "misc_costs": (
        "cost_id bigint, job_id bigint, line_seller_id bigint, name string, currency_id bigint, "
        "amount double, amount_usd double, is_from_customer boolean, is_to_seller boolean, "
        "is_deleted boolean"
    ),
    "brokerage": (
        "brokerage_id bigint, job_id bigint, line_id bigint, "
        "seller_broker_id bigint, seller_currency_id bigint, seller_fee double, "
        "seller_rate double, seller_basis int, seller_unit int, "
        "customer_broker_id bigint, customer_currency_id bigint, customer_fee double, "
        "customer_rate double, customer_basis int, customer_unit int, is_deleted boolean"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(DDL)

_LEGACY_COMMON = (
    "legacy_id bigint, source string, job_code string, vessel string, port string, supplier string, "
    "invoice_number string, job_status string, fuel string, grade_spec string, assignee string, "
    "trade_type string, payment_terms string, stem_at timestamp_ntz, delivery_start_at timestamp_ntz, "
    "delivered_at timestamp_ntz, invoiced_at timestamp_ntz, inquiry_at timestamp_ntz, "
    "due_at timestamp_ntz, created_at timestamp_ntz, modified_at timestamp_ntz, qty_min double, "
    "qty_max double, billed_qty double, sell_price double, buy_price double, margin double, "
    "customer_total double, seller_total double, "
    + ", ".join(f"misc_name_{i} string, misc_amount_{i} double" for i in range(1, 6))
)

# Tables that reports read beside the trading tables: credit limits, and the ledgers of earlier years.
SIDE_DDL: dict[str, str] = {
    "facilities": "facility_id bigint, name string, is_deleted boolean",
    "credit_reviews": (
        "review_id bigint, customer_id bigint, facility_id bigint, created_at timestamp_ntz, is_deleted boolean"
    ),
    "legacy_sales": _LEGACY_COMMON + ", customer string",
    "legacy_purchases": _LEGACY_COMMON + ", seller string, date_paid string",
}

# Document tables: one row per document and line, re-sent in later versions.
DOCUMENT_TABLES = ("seller_invoices", "customer_invoices")


def schema_of(name: str) -> StructType:
    """The declared StructType of a table; every column is nullable, as stored."""
    fields = []
    for column in (DDL | SIDE_DDL)[name].split(","):
        col_name, col_type = column.split()
        fields.append(StructField(col_name, _TYPES[col_type], True))
    return StructType(fields)


def key_of(name: str) -> str:
    """The first column of a table, its row key."""
    return schema_of(name).fields[0].name
