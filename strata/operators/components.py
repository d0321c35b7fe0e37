"""Connected components by distributed min-label propagation with shortcuts.

Items start with their own id as label. Each round, every item takes the smallest
label among its neighbours and then jumps to the label of its label, so long chains
converge in about logarithmically many rounds. Labels of labels are looked up once per
distinct label and written before they are joined back: the table is then small enough to
broadcast, or adaptive execution can split the rows of one giant component over many
tasks. Labels are checkpointed every round: lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def components_of_pairs(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """(item, component) for every item of ``pairs``; component = smallest item it is linked to.

    Pairs with a NULL on either side link nothing; the other side is its own component.
    """
    checkpoint_dir(pairs.sparkSession)
    links = (pairs.filter(F.col(left) != F.col(right))
             .select(F.explode(F.array(F.struct(F.col(left).alias("item"), F.col(right).alias("other")),
                                       F.struct(F.col(right).alias("item"), F.col(left).alias("other")))).alias("link"))
             .select("link.*").distinct().checkpoint())
    labels = (pairs.select(F.explode(F.array(left, right)).alias("item")).filter("item IS NOT NULL").distinct()
              .withColumn("label", F.col("item")).checkpoint())
    changed = True
    while changed:
        near = (links.join(labels, "item").groupBy("other").agg(F.min("label").alias("near"))
                .withColumnRenamed("other", "item"))
        spread = (labels.join(near, "item", "left")
                  .select("item", F.col("label").alias("old"), F.least("label", "near").alias("label")).checkpoint())
        targets = spread.select(F.col("label").alias("item")).distinct()
        jumps = targets.join(spread, "item").select(F.col("item").alias("label"), F.col("label").alias("jump")).checkpoint()
        moved = (spread.join(jumps, "label").select("item", F.col("jump").alias("label"), (F.col("jump") < F.col("old")).alias("changed"))
                 .checkpoint())
        changed = not moved.filter("changed").isEmpty()
        labels = moved.select("item", "label")
    return labels.withColumnRenamed("label", "component")


def connected_components(edges: DataFrame, item: str, key: str) -> DataFrame:
    """(item, component) for items linked through shared keys; component = smallest item id in it.

    Every key links its items to the smallest of them. Items whose key is NULL only
    appear as their own component.
    """
    centres = edges.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(item).alias("centre"))
    pairs = edges.join(centres, key, "left").select(F.col(item).alias("a"), F.coalesce("centre", item).alias("b")).distinct()
    return components_of_pairs(pairs, "a", "b").withColumnRenamed("item", item)
