"""What customers buy together, and what they may want next.

Both reports start from one row per customer. Its product list is never longer
than the catalogue, however many orders the customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailflow.schema import UNKNOWN_ITEM
from retailflow.sources.staging import stage

PART = 64  # products of one customer that a task pairs with the rest
IS_PRODUCT = f"item != '{UNKNOWN_ITEM}'"


def customer_baskets(sales: DataFrame) -> DataFrame:
    """Per customer: the distinct products ever bought, sorted, the orders, and the orders per category as a map.

    Rows are first reduced per customer and category, so a customer with a
    third of all orders arrives as a few rows. The result is staged.
    """
    parts = sales.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.collect_set(F.when(F.expr(IS_PRODUCT), F.col("item"))).alias("items")
    )
    whole = parts.groupBy("customer_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.sum("n").alias("orders"),
        F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("by_category"),
    )
    return stage(whole, "customer-baskets")[0]


def product_affinity(sales: DataFrame) -> DataFrame:
    """Per pair of products that a customer bought both of: buyers of each and of both, and the lift over chance."""
    baskets = customer_baskets(sales)
    buyers = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("buyers"))
    # A long list is cut into parts that different tasks pair with the items after them.
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.size("items") - 1) / PART).cast("int"))).alias("part")
    spread = baskets.where(F.size("items") > 1).select("customer_id", "items", parts).repartition("customer_id", "part")
    own = F.slice("items", F.col("part") * PART + 1, F.lit(PART))
    firsts = spread.select("items", "part", F.posexplode(own).alias("at", "item_a"))
    later = F.slice("items", F.col("part") * PART + F.col("at") + 2, F.size("items"))
    pairs = firsts.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("customers_both"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("item").alias(f"item_{side}"), F.col("buyers").alias(f"customers_{side}")), f"item_{side}")
    customers = baskets.agg(F.count(F.lit(1))).scalar()
    both, a, b = (F.col(f"customers_{c}").cast("double") for c in ("both", "a", "b"))
    return pairs.select("item_a", "item_b", "customers_a", "customers_b", "customers_both", (both * customers / (a * b)).alias("lift"))


def recommend_products(sales: DataFrame, k: int = 5, prior: float = 10.0) -> DataFrame:
    """The ``k`` products that each customer has not bought yet and is likeliest to buy, best first.

    The score is the chance that an order is for the product: the customer's
    share of orders in its category times its share of that category's orders.
    The customer's shares start from everyone's, as if from ``prior`` orders.

    Within a category everyone has the same order of products, so a customer
    who owns m of them needs to look at the first k + m only. Just the list of
    categories is attached to every customer, never the catalogue.
    """
    counts = sales.where(IS_PRODUCT).groupBy("item").agg(F.min("category").alias("category"), F.count(F.lit(1)).alias("n"))
    best_first = Window.partitionBy("category").orderBy(F.desc("n"), "item")
    share = F.col("n") / F.sum("n").over(Window.partitionBy("category"))
    products = stage(counts.select("item", "category", "n", share.alias("share"), F.row_number().over(best_first).alias("at")), "products")[0]
    categories = products.groupBy("category").agg(F.max("at").alias("size"), F.sum("n").alias("n"))
    categories = categories.agg(F.collect_list(F.struct("category", "size", "n")), F.sum("n")).toDF("list", "n")
    category, everything = F.col("c.category"), categories.select("n").scalar()

    baskets = customer_baskets(sales)
    bought = F.coalesce(F.try_element_at("by_category", category), F.lit(0))
    weight = (bought + F.lit(prior) * F.col("c.n") / everything) / (F.col("orders") + F.lit(prior))
    each = baskets.withColumn("c", F.explode(categories.select("list").scalar()))
    each = each.select("customer_id", category.alias("category"), F.col("c.size").alias("size"), weight.alias("weight"))
    owned = baskets.select("customer_id", F.explode("items").alias("item")).join(products.select("item", "category", "at"), "item")
    owned = owned.groupBy("customer_id", "category").agg(F.collect_list("at").alias("owned"))
    known = F.coalesce("owned", F.array().cast("array<int>"))
    fresh = F.slice(F.array_except(F.sequence(F.lit(1), F.least("size", F.size(known) + k)), known), 1, k)
    open_places = each.join(owned, ["customer_id", "category"], "left").select("customer_id", "category", "weight", F.explode(fresh).alias("at"))
    scored = open_places.join(products, ["category", "at"]).select("customer_id", "item", F.round(F.col("share") * F.col("weight"), 15).alias("score"))
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "item"))
    return scored.withColumn("place", place).where(F.col("place") <= k).select("customer_id", "place", "item", "score")
