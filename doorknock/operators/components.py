"""Connected components, and clustering of contacts that share email addresses or phone numbers.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020): each iteration shrinks the graph by a constant factor, regardless of its diameter.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, isnotnull

from doorknock.functions.keys import address_key, phone_key
from doorknock.operators.joins import join_lookup
from doorknock.workspace import materialize


def cluster_organisations(contacts: DataFrame) -> DataFrame:
    """Return each contact's ``cluster_id`` (the lowest ``row_id`` in its cluster) and ``cluster_size``.

    Avoids generating all pairs of contacts that share a key. Each key is represented by its first contact, and
    each contact is one edge between its two keys' representatives, so a mailbox shared by millions is one node.
    """
    keyed = materialize(
        contacts.select(
            "row_id", address_key().alias("mailbox"), phone_key().alias("phone")
        )
    )
    contact_nodes = keyed
    for key in ("mailbox", "phone"):
        representatives = (
            keyed.filter(isnotnull(key))
            .groupBy(key)
            .agg(F.min("row_id").alias(f"by_{key}"))
        )
        contact_nodes = join_lookup(
            contact_nodes, representatives, key, nulls_by="row_id"
        )
    contact_nodes = materialize(
        contact_nodes.selectExpr(
            "row_id", "coalesce(by_mailbox, by_phone, row_id) AS node", "by_phone"
        )
    )

    components = connected_components(
        contact_nodes.selectExpr("node AS a", "by_phone AS b")
    )
    members = materialize(
        join_lookup(contact_nodes, components, "node").selectExpr(
            "row_id", "coalesce(component, node) AS cluster_id"
        )
    )
    sizes = members.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return join_lookup(members, sizes, "cluster_id").select(
        "row_id", "cluster_id", "cluster_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` of the edge list (``a``, ``b``) with the lowest node in its ``component``."""
    edges, contractions = _distinct_edges(edges), []
    for seed in count():
        representatives = materialize(_choose_representatives(edges, seed))
        contractions.append(representatives)
        for endpoint in "ab":
            edges = (
                join_lookup(edges, representatives.toDF(endpoint, "into"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        edges = _distinct_edges(edges)
        if edges.isEmpty():
            break

    labels = contractions.pop().toDF("node", "component")
    for representatives in reversed(contractions):
        propagated = join_lookup(
            representatives,
            labels.toDF("representative", "component"),
            "representative",
        )
        labels = propagated.selectExpr(
            "node", "coalesce(component, representative) AS component"
        )
    labels = materialize(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return join_lookup(labels, min_nodes, "component").selectExpr(
        "node", "lowest AS component"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    min_hash_endpoint = expr(f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)")
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_hash_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS representative")
    )
