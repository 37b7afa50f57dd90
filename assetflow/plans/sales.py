"""Sales and library reports over bound relations.

Inputs are plain DataFrames:

* ``customers(id, first_name, last_name)``
* ``items(id, name, price decimal(12,2))``
* ``purchases(id, customer_id, item_id)``
* ``student(id, name, address, grade)``, ``book(id, book_name)``,
  ``student_book(student_id, book_id)``

Aggregates run on the fact table before it meets the dimension (Catalyst does not push
aggregation below a join), so the join sees one row per customer or item instead of one
per purchase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assetflow.functions.jsonfn import json_build_object
from assetflow.operators.ids import max_key, with_positions
from assetflow.operators.relational import delete_where, filter_like, update_where
from assetflow.session import materialize

CUSTOMER_COLUMNS = ["id", "first_name", "last_name"]

#: The same report in plain SQL over views named customers, purchases and items.
SPEND_PER_CUSTOMER_SQL = """
SELECT c.id, c.first_name, c.last_name, count(*) AS count, sum(i.price) AS total
FROM customers c
JOIN purchases p ON p.customer_id = c.id
JOIN items i ON i.id = p.item_id
GROUP BY c.id, c.first_name, c.last_name
"""

PURCHASES_PER_CUSTOMER_SQL = """
SELECT c.id, c.first_name, c.last_name, count(*) AS count
FROM customers c JOIN purchases p ON p.customer_id = c.id
GROUP BY c.id, c.first_name, c.last_name
"""


def purchases_per_customer(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Purchase count per customer that has purchases."""
    counts = purchases.groupBy("customer_id").agg(F.count(F.lit(1)).alias("count"))
    return customers.select(*CUSTOMER_COLUMNS).join(
        counts, F.col("id") == F.col("customer_id")
    ).select(*CUSTOMER_COLUMNS, "count")


def spend_per_customer(customers: DataFrame, purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Items bought and total spent (exact decimal) per customer that has purchases."""
    priced = purchases.join(items.select(F.col("id").alias("item_id"), "price"), "item_id")
    per_customer = priced.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("count"), F.sum("price").alias("total")
    )
    return customers.select(*CUSTOMER_COLUMNS).join(
        per_customer, F.col("id") == F.col("customer_id")
    ).select(*CUSTOMER_COLUMNS, "count", "total")


def revenue_per_item(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Sales count, exact revenue and revenue rank (highest first, ties by id) per sold item."""
    counts = purchases.groupBy("item_id").agg(F.count(F.lit(1)).alias("count"))
    sold = items.select("id", "name", "price").join(counts, F.col("id") == F.col("item_id"))
    revenue = sold.select(
        "id", "name", "price", "count",
        (F.col("price") * F.col("count")).cast("decimal(22,2)").alias("sum"),
    )
    ranked = with_positions(revenue, [F.col("sum").desc(), F.col("id").asc()], name="rank")
    return ranked.select("id", "name", "price", "count", "sum", F.col("rank").cast("int"))


def customers_joined_to_purchases(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per purchase with its customer's names."""
    return customers.select(*CUSTOMER_COLUMNS).join(
        purchases.select(F.col("id").alias("purchase_id"), "customer_id", "item_id"),
        F.col("id") == F.col("customer_id"),
    ).select(*CUSTOMER_COLUMNS, "purchase_id", "customer_id", "item_id")


def items_purchases_customers(items: DataFrame, purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchases matched to both their item and their customer."""
    p = purchases.select(F.col("id").alias("purchase_id"), "customer_id", "item_id")
    i = items.select(F.col("id").alias("item_id"), "name", "price")
    c = customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")
    return p.join(i, "item_id").join(c, "customer_id").select(
        "item_id", "name", "price", "purchase_id", "customer_id", "first_name", "last_name"
    )


def customers_with_last_name_like(customers: DataFrame, pattern: str = "%t%") -> DataFrame:
    """Customers whose last name matches a case-sensitive LIKE pattern."""
    return filter_like(customers.select(*CUSTOMER_COLUMNS), "last_name", pattern)


def top_customer_document(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """``{status: 'success', result: <first name of the top buyer>}`` as one row.

    The top buyer has the most purchases, ties to the lowest id; ``result`` is '' when
    there are no purchases or the name is NULL. A global aggregate always yields one row.
    """
    counted = purchases_per_customer(customers, purchases)
    best = counted.agg(
        F.min_by(F.col("first_name"), F.struct((-F.col("count")).alias("c"), F.col("id"))).alias("winner")
    )
    return best.select(F.lit("success").alias("status"), F.coalesce(F.col("winner"), F.lit("")).alias("result"))


def top_customer_json(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """The top-buyer document as one JSON text column ``doc``."""
    row = top_customer_document(customers, purchases)
    return row.select(json_build_object(("status", F.col("status")), ("result", F.col("result"))).alias("doc"))


def register_customer_name(spark: SparkSession, customers_view: str, function: str = "customer_name") -> None:
    """Register SQL function ``function(cid)``: first name, a space, last name; NULL if unknown."""
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {function}(cid BIGINT)
        RETURNS STRING
        RETURN SELECT first(c.first_name || ' ' || c.last_name) FROM {customers_view} c WHERE c.id = cid
        """
    )


def customer_full_names(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """``(id, full_name)`` per customer through the registered name function.

    The function body is a correlated scalar subquery, which Catalyst rewrites into a
    join, so this runs as one distributed join rather than one lookup per row.
    """
    view = "assetflow_customers"
    customers.select(*CUSTOMER_COLUMNS).createOrReplaceTempView(view)
    register_customer_name(spark, view)
    return spark.sql(f"SELECT id, customer_name(id) AS full_name FROM {view}")


def register_sum(spark: SparkSession, function: str = "get_sum") -> None:
    """Register SQL function ``function(a, b)`` returning the integer sum (NULL if either is)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {function}(val1 INT, val2 INT) RETURNS INT RETURN val1 + val2"
    )


def nation_key_sums(spark: SparkSession, nation: DataFrame) -> DataFrame:
    """``n_nationkey + n_regionkey`` per nation through the registered sum function."""
    register_sum(spark)
    return nation.select("n_nationkey", F.expr("get_sum(n_nationkey, n_regionkey)").alias("total"))


FIRST_NAME_EMPTY = "First name is null or empty"
LAST_NAME_EMPTY = "Last name is null or empty"


def add_customers(
    candidates: DataFrame,
    customers: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Validate candidate names ``(seq, f_name, l_name)``, append accepted ones as new customers.

    Names are not trimmed, so a single space is valid. Accepted candidates get new ids
    after the highest customer id, in seq order; the customers table with the appended rows
    is written to ``out_dir/customers`` and the per-candidate results are returned.
    """
    reason = (
        F.when(F.col("f_name").isNull() | (F.col("f_name") == ""), F.lit(FIRST_NAME_EMPTY))
        .when(F.col("l_name").isNull() | (F.col("l_name") == ""), F.lit(LAST_NAME_EMPTY))
    )
    judged = candidates.select("seq", "f_name", "l_name", reason.alias("details"))
    failed_first = F.col("details").isNotNull()
    ranked = with_positions(judged, [failed_first, F.col("seq")], name="_pos", start=max_key(customers, "id") + 1)
    ok = F.col("details").isNull()
    results = ranked.select(
        "seq",
        F.when(ok, F.lit("Success")).otherwise(F.lit("Fail")).alias("status"),
        "details",
        F.when(ok, F.col("f_name")).alias("first_name"),
        F.when(ok, F.col("l_name")).alias("last_name"),
        F.when(ok, F.col("_pos")).alias("new_id"),
    )
    added = results.where(ok).select(F.col("new_id").alias("id"), "first_name", "last_name")
    customers.select(*CUSTOMER_COLUMNS).unionByName(added).write.mode("errorifexists").parquet(f"{out_dir}/customers")
    results.write.mode("errorifexists").parquet(f"{out_dir}/results")
    return candidates.sparkSession.read.parquet(f"{out_dir}/results")


def revenue_view(spark: SparkSession, customers: DataFrame, purchases: DataFrame, items: DataFrame, view: str = "money_spent") -> DataFrame:
    """Create the money-spent view, read it, then drop it; returns the rows read.

    Columns: id, first_name, last_name and ``Money Spent``, ordered by id.
    """
    spent = spend_per_customer(customers, purchases, items).select(
        *CUSTOMER_COLUMNS, F.col("total").alias("Money Spent")
    )
    spent.createOrReplaceTempView(view)
    # Materialise into the checkpoint folder before the view goes away; files keep no order.
    rows = materialize(spark.table(view), "money-spent")
    spark.catalog.dropTempView(view)
    return rows.orderBy("id")


def update_item_price(items: DataFrame, item_id: int, price: str) -> DataFrame:
    """Items with the price of ``item_id`` set to ``price``; other rows unchanged."""
    return update_where(items, F.col("id") == F.lit(item_id), {"price": F.lit(price).cast("decimal(12,2)")})


def delete_item(items: DataFrame, item_id: int) -> DataFrame:
    """Items without ``item_id``; a row whose id is NULL is kept."""
    return delete_where(items, F.col("id") == F.lit(item_id))


def order_document(customer: str, product: str, qty: str) -> Column:
    """JSON text ``{customer, items: {product, qty}}`` from three columns (qty as an integer)."""
    return F.to_json(
        F.struct(
            F.col(customer).alias("customer"),
            F.struct(F.col(product).alias("product"), F.col(qty).cast("int").alias("qty")).alias("items"),
        ),
        {"ignoreNullFields": "false"},
    )


def orders_with_quantity_over(docs: DataFrame, min_qty: int = 1) -> DataFrame:
    """Order documents whose ``items.qty``, read as text and cast to int, exceeds ``min_qty``.

    Returns customer, product and quantity as text.
    """
    qty = F.get_json_object("info", "$.items.qty")
    return docs.where(qty.try_cast("int") > F.lit(min_qty)).select(
        F.get_json_object("info", "$.customer").alias("customer"),
        F.get_json_object("info", "$.items.product").alias("product"),
        qty.alias("quantity"),
    )


def books_per_student(student: DataFrame, student_book: DataFrame, book: DataFrame) -> DataFrame:
    """Loans per student (inner joins to students and books), the student id not returned."""
    loans = student_book.join(book.select(F.col("id").alias("book_id")), "book_id", "left_semi")
    per_student = loans.groupBy("student_id").agg(F.count(F.lit(1)).alias("books_issued"))
    return student.join(per_student, F.col("id") == F.col("student_id")).select(
        "name", "grade", "address", "books_issued"
    )

