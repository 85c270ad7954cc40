"""Product families: groups of products that customers buy together more often than chance would have it.

Families maximise modularity: the weight of the links inside them, less what products as popular as these
would have between them anyway.  That discount keeps bestsellers such as gift wrapping, which go
with everything, from merging families.  Products move between families in rounds of joins and
aggregations until no move pays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutique.session import shared_folder

# Rounds of moves at most, and the share of products that may still move in the last two.
_ROUNDS, _STILL_MOVING = 12, 0.01


def product_links(baskets: DataFrame) -> DataFrame:
    """(node, neighbour, weight), in both directions: baskets that hold both products.

    ``baskets`` has an array of distinct products, ``items``, per basket.
    """
    pairs = (baskets.select("items", F.explode("items").alias("node"))
             .select("node", F.explode("items").alias("neighbour")).where("node < neighbour")
             .groupBy("node", "neighbour").agg(F.count(F.lit(1)).alias("weight")))
    return pairs.unionByName(pairs.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "weight"))


def _move(links: DataFrame, families: DataFrame, whole: int) -> DataFrame:
    """Each node whose turn it is joins the neighbouring family that gains most.

    About half of the nodes have their turn, by the next bit of their ``coin``, so that two of them don't
    just change places.
    """
    totals = families.groupBy("family").agg(F.sum("strength").alias("total"))
    near = families.select(F.col("node").alias("neighbour"), "family")
    bonds = (links.join(near, "neighbour").select("node", "family", "weight")
             .unionByName(families.select("node", "family", F.lit(0).alias("weight")))
             .groupBy("node", "family").agg(F.sum("weight").alias("weight")))
    own = families.select("node", "strength", "coin", F.col("family").alias("own"))
    others = F.col("total") - F.when(F.col("family") == F.col("own"), F.col("strength")).otherwise(0)
    gain = F.col("weight") - F.col("strength") * others / whole
    best = (bonds.join(own, "node").join(totals, "family")
            .groupBy("node", "strength", "coin", "own").agg(F.max_by("family", F.struct(gain, F.col("family") == F.col("own"), "family")).alias("best")))
    moves = (F.pmod("coin", F.lit(2)) == 0) & (F.col("best") != F.col("own"))
    return best.select("node", "strength", F.shiftright("coin", 1).alias("coin"), F.when(moves, F.col("best")).otherwise(F.col("own")).alias("family"), moves.alias("moved"))


def link_families(links: DataFrame) -> DataFrame:
    """(node, family) for every node of ``links``; what names a family is any node.

    All nodes start alone and move until hardly any of them still does.
    """
    shared_folder(links.sparkSession)
    links = links.checkpoint()
    families = (links.groupBy("node").agg(F.sum("weight").alias("strength"))
                .select("node", "strength", F.xxhash64("node").alias("coin"), F.col("node").alias("family"), F.lit(True).alias("moved")).checkpoint())
    nodes, whole = families.agg(F.count("node"), F.sum("strength")).first()
    settled = 0
    for _ in range(_ROUNDS if nodes else 0):
        families = _move(links, families, whole).checkpoint()
        settled = settled + 1 if families.where("moved").count() <= nodes * _STILL_MOVING else 0
        if settled == 2:
            break
    return families.select("node", "family")


def product_families(baskets: DataFrame) -> DataFrame:
    """Per product in any basket: its family, named after the smallest id in it, and the family's size.

    ``baskets`` are those of ``delivered_baskets``.  A product never bought with another is alone.
    """
    products = baskets.select(F.explode("items").alias("product_id")).distinct()
    families = link_families(product_links(baskets)).withColumnRenamed("node", "product_id")
    placed = products.join(families, "product_id", "left").withColumn("family", F.coalesce("family", "product_id"))
    sizes = placed.groupBy("family").agg(F.min("product_id").alias("family_id"), F.count(F.lit(1)).alias("family_size"))
    return placed.join(sizes, "family").select("product_id", "family_id", "family_size")
