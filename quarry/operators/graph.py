"""Connected components by labels that are passed to neighbours and followed to their ends.

Every node starts with itself as label. In each round an edge offers the smaller label to its
other end and to that end's own label, and then each node takes its label's label. So labels
cross a chain in steps that double, and the search ends when a round changes nothing. The label
table is checkpointed each round, which cuts lineage and survives lost executors. Adaptive
skew-join splitting handles nodes with very many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each node of ``edges`` (columns ``a`` and ``b``) with the smallest node
    that it is linked to over any number of edges. An edge from a node to itself adds the node.
    Edges with a null end are left out."""
    edges = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    links = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = materialize(links.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")))
    links = links.where(F.col("a") != F.col("b"))
    changed = True
    while changed:
        of_a = labels.select(F.col("node").alias("a"), F.col("component").alias("label_a"))
        of_b = labels.select(F.col("node").alias("b"), F.col("component").alias("label_b"))
        offers = (links.join(of_b, "b").groupBy("a").agg(F.min("label_b").alias("label_b")).join(of_a, "a")
                       .where(F.col("label_b") < F.col("label_a"))
                       .select(F.explode(F.array("a", "label_a")).alias("node"), F.col("label_b").alias("offer"))
                       .groupBy("node").agg(F.min("offer").alias("offer")))
        taken = materialize(labels.join(offers, "node", "left")
                                  .select("node", F.least("component", "offer").alias("component"),
                                          (F.col("offer") < F.col("component")).alias("changed")))
        changed = not taken.where("changed").isEmpty()
        if changed:
            followed = taken.select(F.col("node").alias("component"), F.col("component").alias("next"))
            labels = materialize(taken.join(followed, "component").select("node", F.col("next").alias("component")))
    return labels


def vin_user_components(edges: DataFrame) -> DataFrame:
    """Per vin: ``component`` (smallest vin of its component, byte order) and the distinct
    vins and users in that component. ``edges`` has ``user_id`` and ``vin``."""
    edges = materialize(edges.select("user_id", "vin").filter(F.col("vin").isNotNull()).distinct())
    # linking each vin of a user to the user's first one connects the same vins as the user does
    first = edges.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("vin").alias("first_vin"))
    linked = edges.join(first, "user_id", "left").select(F.col("vin").alias("a"),
                                                         F.coalesce("first_vin", "vin").alias("b"))
    vins = connected_components(linked).withColumnRenamed("node", "vin")
    users = first.join(vins.withColumnRenamed("vin", "first_vin"), "first_vin")
    vin_counts = vins.groupBy("component").agg(F.count(F.lit(1)).alias("vins_in_component"))
    user_counts = users.groupBy("component").agg(F.count(F.lit(1)).alias("users_in_component"))
    return (vins.join(vin_counts, "component").join(user_counts, "component", "left")
                .select("vin", "component", "vins_in_component",
                        F.coalesce("users_in_component", F.lit(0)).cast("long").alias("users_in_component")))


def standing(links: DataFrame, damping: float = 0.85, precision: float = 0.0005) -> DataFrame:
    """``node, score, senders``: the standing of each node of a weighted network (``sender, recipient, weight``).

    A node passes ``damping`` of its score to its recipients by weight; the rest, and all that nodes
    without recipients hold, is shared by all nodes alike. Scores add up to 1. ``senders`` counts the
    rows linking to a node; a pair of nodes must have one row.

    The sums of all paths into a node, from 1 for each node, are its score but for one common factor. Each
    round adds the paths that are one link longer. When no node gains more than a share ``precision``
    of 1, all longer paths together add at most that share to any score, so the search ends there.
    """
    # each round moves all links, so they carry numbers for nodes and their plain weights, which pack well
    links = materialize(links.select("sender", "recipient", F.col("weight").cast("double").alias("weight")))
    nodes = materialize(links.select(F.explode(F.array("sender", "recipient")).alias("node")).distinct()
                             .withColumn("id", F.monotonically_increasing_id()))
    sent = links.groupBy("sender").agg(F.sum("weight").alias("sent"))
    numbered = (links.join(nodes.select(F.col("node").alias("sender"), F.col("id").alias("from")), "sender")
                     .join(nodes.select(F.col("node").alias("recipient"), F.col("id").alias("to")), "recipient"))
    shares = materialize(numbered.select("from", "to", F.col("weight").alias("share")))
    state = materialize(nodes.join(sent, nodes["node"] == sent["sender"], "left").select(
        "id", (damping / F.col("sent")).alias("rate"), F.lit(1.0).alias("total"), F.lit(1.0).alias("gain")))
    while not state.where(F.col("gain") > precision / 2).isEmpty():
        gains = state.where((F.col("gain") > 0) & F.col("rate").isNotNull()).select(F.col("id").alias("from"), (F.col("gain") * F.col("rate")).alias("gain"))
        received = (shares.join(gains, "from").groupBy(F.col("to").alias("id"))
                          .agg(F.sum(F.col("share") * F.col("gain")).alias("received")))
        gain = F.coalesce("received", F.lit(0.0))
        state = materialize(state.join(received, "id", "left").select("id", "rate", (F.col("total") + gain).alias("total"), gain.alias("gain")))
    everything = state.select(F.sum("total")).scalar()
    senders = shares.groupBy(F.col("to").alias("id")).agg(F.count(F.lit(1)).alias("senders"))
    return (nodes.join(state, "id").join(senders, "id", "left")
                 .select("node", (F.col("total") / everything).alias("score"), F.coalesce("senders", F.lit(0)).alias("senders")))
