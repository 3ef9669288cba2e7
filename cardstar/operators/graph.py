"""Connected components, and the groups of holder names that share cards.

Components are found by alternating two star operations on the edge list:
every node's larger neighbours, then its smaller ones, are linked to the
smallest node among them.  Paths shrink by a factor each time, so the number
of steps grows with the logarithm of the longest path.  A node with very many
neighbours is no bottleneck: the smallest neighbours are aggregated before
the shuffle and stored, so adaptive execution can split the join on such a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardstar.session import reliable_checkpoint, scratch_tables


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Nodes may be of any type that has an order.  Edges with a null end are
    ignored; an edge from a node to itself only names the node.
    """
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    with scratch_tables(edges.sparkSession) as keep:
        ends = keep(ends.distinct())
        links = ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        while True:
            both = links.union(links.select("b", "a"))
            smallest = keep(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
            links = keep(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
            smallest = keep(links.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high")))
            roots = smallest.select(F.col("a").alias("low"))
            if smallest.where("low <> high").isEmpty() and smallest.join(roots, "low", "left_semi").isEmpty():
                break
            moved = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            links = keep(moved.union(smallest.select("a", F.col("low").alias("b"))).distinct())
        nodes = ends.select("a").union(ends.select("b")).distinct()
        found = nodes.join(links, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
        return reliable_checkpoint(found)


def holder_card_components(cleaned: DataFrame) -> DataFrame:
    """One row per holder name: the smallest name of its group and the group's size."""
    # A name sorts before every card, so a component is called by its smallest name.
    card = F.struct(F.lit(1).alias("tipo"), F.concat_ws("\x1f", F.col("conta").cast("string"), "final_cartao").alias("valor"))
    name = F.struct(F.lit(0).alias("tipo"), F.col("nome_titular").alias("valor"))
    groups = connected_components(cleaned.select(name.alias("nome"), card.alias("cartao")), "nome", "cartao")
    members = groups.select("node.tipo", "node.valor", F.col("component.valor").alias("grupo"))
    sizes = members.groupBy("grupo").agg(F.count_if(F.col("tipo") == 0).alias("qtd_nomes"), F.count_if(F.col("tipo") == 1).alias("qtd_cartoes"))
    names = members.where("tipo = 0").select(F.col("valor").alias("nome_titular"), "grupo")
    return names.join(sizes, "grupo").select("nome_titular", "grupo", "qtd_nomes", "qtd_cartoes")
