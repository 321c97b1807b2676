"""Which kinds of products customers buy one after another."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.storage import stored

#: Customers that one task searches at a time.
CUSTOMERS_PER_BLOCK = 10_000


def _followed_paths(bought, least: int, wanted: set[tuple] | None = None):
    """Paths that at least ``least`` customers of a block follow, of those ``wanted`` if given.

    Each follower is kept as the earliest time at which the path was complete: whoever can go on from
    a later time can go on from that one.  A time is one number for customer and day, so one sorted
    search finds the next purchase of an item for all followers.  A path goes on only with items that
    may also follow it without its last step, as a longer path never has more followers.
    """
    import numpy as np
    import pandas as pd

    customer, names = pd.factorize(bought["customer_id"])
    day = bought["day"].to_numpy("int64") - bought["day"].min() + 1
    span = int(day.max()) + 1
    time = pd.Series(customer * span + day)
    times = {item: np.append(np.sort(t.to_numpy()), len(names) * span) for item, t in time.groupby(bought["item"].to_numpy())}
    found, open_paths = [], [((), np.arange(len(names)) * span, list(times))]
    while open_paths:
        path, reached, items = open_paths.pop()
        longer = {}
        for item in items:
            if wanted is None or (*path, item) in wanted:
                after = times[item][np.searchsorted(times[item][:-1], reached, side="right")]
                after = after[after // span == reached // span]
                if len(after) >= least:
                    longer[item] = after
        found += [([*path, item], len(after)) for item, after in longer.items()]
        open_paths += [((*path, item), after, list(longer)) for item, after in longer.items()]
    return pd.DataFrame(found, columns=["path", "customers"])


def frequent_purchase_paths(purchases: DataFrame, min_support: float = 0.05) -> DataFrame:
    """Paths of two or more steps that at least ``min_support`` of all customers follow.

    ``purchases`` has customer_id, item and day.  A customer follows a path if they bought its items on
    strictly rising days.  Customers are dealt to blocks.  A path with enough followers overall has the
    same share of followers in one block at least, so the paths found block by block hold all that
    count.  A second pass counts the followers of these paths in every block.
    """
    c, share = F.col, Fraction(str(min_support))
    bought = stored(purchases.select("customer_id", "item", F.unix_date("day").alias("day")).distinct(), "purchase-days")
    total = bought.select("customer_id").distinct().count()
    blocks = max(1, math.ceil(total / CUSTOMERS_PER_BLOCK))
    by_block = bought.withColumn("block", F.pmod(F.xxhash64("customer_id"), F.lit(blocks)))
    schema = f"path array<{bought.schema['item'].dataType.simpleString()}>, customers long"

    def frequent_in_block(block):
        return _followed_paths(block, max(1, math.ceil(share * block["customer_id"].nunique())))

    def followers_in_block(block, paths):
        return _followed_paths(block, 1, {tuple(p) for p in paths["path"]}) if len(block) else paths[["path"]].assign(customers=0)

    candidates = by_block.groupBy("block").applyInPandas(frequent_in_block, schema).select("path").distinct()
    everywhere = candidates.crossJoin(F.broadcast(bought.sparkSession.range(blocks).withColumnRenamed("id", "block")))
    counted = by_block.groupBy("block").cogroup(everywhere.groupBy("block")).applyInPandas(followers_in_block, schema)
    frequent = stored(counted.groupBy("path").agg(F.sum("customers").alias("customers"))
                      .where(c("customers") >= max(1, math.ceil(share * total))), "frequent-paths")
    steps = F.size("path")
    before = frequent.select(c("path").alias("start"), c("customers").alias("started"))
    return frequent.where(steps > 1).join(before, F.slice("path", 1, steps - 1) == c("start")).select(
        "path", steps.alias("path_length"), "customers", (c("customers") / F.lit(total)).alias("support"),
        (c("customers") / c("started")).alias("continuation_share"))
