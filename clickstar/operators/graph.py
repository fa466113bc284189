"""Connected components of the device-address graph, with DataFrame iterations.

The algorithm alternates the large-star and small-star operations of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round
links every node to the smallest node it can see, until no edge changes. It
needs O(log^2 n) rounds, each a few joins and aggregations; lineage is cut
after every round with a reliable checkpoint so that a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickstar.operators.decode import decode_messages

# Node names: a device sorts before any address, so a component's smallest
# node is its smallest device.
DEVICE_PREFIX = "d:"
ADDRESS_PREFIX = "i:"


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges)
    m = adj.groupBy("a").agg(F.min("b").alias("m"))
    m = m.withColumn("m", F.least("a", "m"))
    out = adj.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_ways(edges).where(F.col("b") < F.col("a"))
    m = adj.groupBy("a").agg(F.min("b").alias("m"))
    linked = adj.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    selves = m.select("a", F.col("m").alias("b"))
    out = linked.unionByName(selves)
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Map each node of an undirected edge list (a, b) to the smallest node of its component."""
    current = edges.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    current = current.checkpoint()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current)).checkpoint()
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # At convergence every edge links a node to its component's smallest node.
    labels = _both_ways(current).groupBy("a").agg(F.min("b").alias("m"))
    return labels.select(F.col("a").alias("node"), F.least("a", "m").alias("component"))


def _usable(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _strip(c: str):
    return F.expr(f"substring({c}, {len(DEVICE_PREFIX) + 1})")


def device_ip_clusters(messages: DataFrame) -> DataFrame:
    """Per device: the smallest device id of its component (linked through shared addresses) and its size."""
    decoded = decode_messages(messages).where(F.col("id").isNotNull())
    devices = decoded.where(_usable("device_id")).select(F.concat(F.lit(DEVICE_PREFIX), "device_id").alias("node")).distinct()
    edges = decoded.where(_usable("device_id") & _usable("ip")).select(
        F.concat(F.lit(DEVICE_PREFIX), "device_id").alias("a"), F.concat(F.lit(ADDRESS_PREFIX), "ip").alias("b")
    ).distinct()
    comp = connected_components(edges)
    dev = devices.join(comp, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = dev.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_devices"))
    out = dev.join(sizes, "component")
    return out.select(
        _strip("node").alias("device_id"), _strip("component").alias("cluster_id"), "cluster_devices"
    )
