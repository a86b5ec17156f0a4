"""Nest customers, orders and line items into documents and shred them back.

Shows that the shredding operators know nothing about roofs: the same
`TableSpec` / `shred` pair flattens a different document model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treeshred.operators.shred import Level, TableSpec, shred


def customer_documents(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One JSON text per customer: its columns plus its orders and their line items.

    Line items are nested per order and orders per customer with grouped
    `collect_list` (partial aggregation per task). A customer without orders
    gets an empty array; orders without a customer are left out.
    """
    items = lineitem.groupBy("l_orderkey").agg(
        F.collect_list(F.struct(*lineitem.columns)).alias("lineitems")
    )
    nested_orders = orders.join(items, orders["o_orderkey"] == items["l_orderkey"], "left").select(
        "o_custkey",
        F.struct(
            *[orders[c] for c in orders.columns],
            F.coalesce(F.col("lineitems"), F.array().cast(items.schema["lineitems"].dataType)).alias(
                "lineitems"
            ),
        ).alias("order"),
    )
    per_customer = nested_orders.groupBy("o_custkey").agg(
        F.collect_list("order").alias("orders")
    )
    docs = customer.join(
        per_customer, customer["c_custkey"] == per_customer["o_custkey"], "left"
    ).select(
        *[customer[c] for c in customer.columns],
        F.coalesce(F.col("orders"), F.array().cast(per_customer.schema["orders"].dataType)).alias(
            "orders"
        ),
    )
    return docs.select(F.to_json(F.struct(*docs.columns)).alias("document"))


def document_schema(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> T.StructType:
    """Declared schema of a customer document."""
    item = T.StructType(lineitem.schema.fields)
    order = T.StructType(list(orders.schema.fields) + [T.StructField("lineitems", T.ArrayType(item))])
    return T.StructType(list(customer.schema.fields) + [T.StructField("orders", T.ArrayType(order))])


LINE_ITEMS = TableSpec(
    name="customer_line_items",
    levels=(Level("root.orders", "order"), Level("order.lineitems", "item")),
    columns=(
        ("c_custkey", "root.c_custkey"),
        ("o_orderkey", "order.o_orderkey"),
        ("l_linenumber", "item.l_linenumber"),
        ("l_quantity", "item.l_quantity"),
        ("l_extendedprice", "item.l_extendedprice"),
    ),
)


def shred_order_documents(customer: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Serialise, parse under the declared schema and shred to line-item level."""
    texts = customer_documents(customer, orders, lineitem)
    schema = document_schema(customer, orders, lineitem)
    parsed = texts.select(F.from_json("document", schema).alias("d")).select("d.*")
    return shred(parsed, LINE_ITEMS)
