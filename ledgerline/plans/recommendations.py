"""Products that customers are likely to buy next, from what they and others bought.

A product's chance starts from its popularity.  It rises with every product of the customer's that
other customers bought together with it more often than chance explains.  Only two short lists are
scored for a customer: the closest products to those bought, and the most popular ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.scalar import lit_ts
from ..operators.ranking import top_k_per_group
from ..operators.storage import stored
from ..session import shuffle_start
from .baskets import pair_counts

#: Closest products kept for each product.
NEIGHBOURS = 20
#: Joint customers that chance adds to every pair, so that rare pairs say little.
PRIOR = 20.0
#: Purchased products that one task scores; each brings up to ``NEIGHBOURS`` candidates.
PURCHASES_PER_TASK = 200_000


def _entry(place: Column | str, gain: Column | float = 0.0, owned: bool = False) -> Column:
    """A product, by its place among the popular ones, that counts for or against recommending it."""
    place = F.col(place) if isinstance(place, str) else place
    return F.struct(place.cast("int").alias("place"), (gain if isinstance(gain, Column) else F.lit(gain)).alias("gain"), F.lit(owned).alias("owned"))


def closest_products(bought: DataFrame, candidates: DataFrame) -> DataFrame:
    """product_id, other, gain: how much likelier than by chance buyers of a product buy another one."""
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    customers = max(1, bought.select("customer_id").distinct().count())
    pairs = pair_counts(bought.withColumnRenamed("customer_id", "sales_order_id"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), F.col("pair_orders").alias("joint")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), F.col("pair_orders").alias("joint")))).alias("p")).select("p.*")
    expected = F.col("n") * F.col("n_other") / customers
    gains = both.join(candidates.select(F.col("product_id").alias("other")), "other").join(buyers, "product_id") \
        .join(buyers.select(F.col("product_id").alias("other"), F.col("n").alias("n_other")), "other") \
        .select("product_id", "other", ((F.col("joint") + PRIOR) / (expected + PRIOR) - 1).alias("gain")).where("gain > 0")
    return top_k_per_group(gains, ["product_id"], [F.desc("gain"), F.asc("other")], NEIGHBOURS).drop("rank")


def customer_product_recommendations(lines: DataFrame, products: DataFrame, cutoff: dt.datetime, k: int = 10) -> DataFrame:
    """The ``k`` best products for every customer with a purchase before ``cutoff``.

    ``lines`` are silver order lines, ``products`` bronze products as of ``cutoff``.  Recommended are
    active finished goods that the customer has not bought.  Output: customer_id, rank, product_id,
    score.  A customer gets fewer than ``k`` rows only if fewer products are left.
    """
    before = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull() & (F.col("order_date") < lit_ts(cutoff)))
    history = stored(before.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("lines")), "purchases")
    bought = history.select("customer_id", "product_id")
    sold = history.groupBy("product_id").agg(F.sum("lines").alias("lines"))
    active = products.where("finished_goods_flag = 1 and product_status = 'Active'").select("product_id").distinct().join(sold, "product_id", "left")
    # the window holds the catalogue, not the sales
    popular = stored(active.select("product_id", (F.coalesce("lines", F.lit(0)) + 1).alias("lines")).withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("product_id")))), "popular-products")

    # per product its own place and the closest products' places: a short row for each, which every task can hold
    close = closest_products(bought, popular).join(popular.select(F.col("product_id").alias("other"), "place"), "other") \
        .groupBy("product_id").agg(F.collect_list(_entry("place", F.col("gain"))).alias("close"))
    known = stored(popular.select("product_id", "place").join(close, "product_id", "full"), "closest-products")

    # all purchases of a customer go to one task, where the candidates are listed, added up and ranked
    tasks = max(shuffle_start(history.sparkSession), history.count() // PURCHASES_PER_TASK)
    customer = Window.partitionBy("customer_id")
    dealt = bought.repartition(tasks, "customer_id").withColumns({
        "bought": F.count(F.lit(1)).over(customer), "number": F.row_number().over(customer.orderBy("product_id"))})
    # of the first k + n popular products, a buyer of n products has k left: one comes with each purchase, k with the first
    more = F.transform(F.sequence(F.col("bought") + 1, F.col("bought") + k), lambda place: _entry(place))
    entries = F.concat(F.array(_entry("number")), F.when(F.col("number") == 1, more).otherwise(F.array()),
                       F.when(F.col("place").isNotNull(), F.array(_entry("place", owned=True))).otherwise(F.array()),
                       F.coalesce("close", F.array()))
    listed = dealt.join(F.broadcast(known), "product_id", "left").select("customer_id", "bought", F.explode(entries).alias("e"))
    scored = listed.groupBy("customer_id", "bought", "e.place").agg(F.sum("e.gain").alias("gain"), F.max("e.owned").alias("owned")) \
        .where("not owned").join(F.broadcast(popular), "place") \
        .select("customer_id", "product_id", (F.col("lines") * (1 + F.col("gain") / F.col("bought"))).alias("score"))
    best = scored.withColumn("rank", F.row_number().over(customer.orderBy(F.desc("score"), F.asc("product_id")))).where(F.col("rank") <= k)
    return best.select("customer_id", F.col("rank").cast("int").alias("rank"), "product_id", "score")
