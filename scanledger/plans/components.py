"""Split the command log into parts that can be replayed independently.

Nodes are note ids and labels. A command with a non-blank label links its note to its label;
a purge links its note to every non-blank label with a ledger row on that note; a ledger row counted on
another note's line links the two notes. Commands affect one another only through these
links (label state, duplicates, line counts, purges), so each connected part can be replayed
on its own, in parallel with the others.

Connected parts are found with the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a pair of
joins and aggregations, no node's neighbour list is ever collected, and the edge table is
checkpointed between rounds so lineage stays short. The rounds stop as soon as the edges
form a star forest, checked with one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.functions import distinct_commands, is_blank
from scanledger.session import shared_dir


def _note(c: str) -> F.Column:
    return F.concat(F.lit("n:"), F.col(c))


def _label(c: str) -> F.Column:
    return F.concat(F.lit("l:"), F.col(c))


def foreign_line_links(ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Links (a, b) from each ledger row's note to the other note that owns its line."""
    return (
        ledger.filter(F.col("line_id").isNotNull())
        .select("note_id", "line_id")
        .join(note_lines.select("line_id", F.col("note_id").alias("_owner")), "line_id")
        .filter(F.col("_owner") != F.col("note_id"))
        .select(_note("note_id").alias("a"), _note("_owner").alias("b"))
        .distinct()
    )


def command_edges(
    commands: DataFrame, ledger: DataFrame, note_lines: DataFrame, foreign: DataFrame | None = None
) -> DataFrame:
    """Undirected links (u, v) between note and label nodes, u < v, without duplicates.

    ``foreign`` may pass precomputed ``foreign_line_links``: rows added by scans always sit
    on their own note's lines, so those links depend on the base ledger only. Links of rows
    removed since only merge parts that could have been kept apart, which never changes a
    replay result.
    """
    cmds = distinct_commands(commands)
    scans = cmds.filter(~is_blank("label")).select(_note("note_id").alias("a"), _label("label").alias("b"))
    purged = cmds.filter(F.col("op") == "purge").select("note_id").distinct()
    purges = ledger.filter(~is_blank("label")).join(purged, "note_id").select(_note("note_id").alias("a"), _label("label").alias("b"))
    if foreign is None:
        foreign = foreign_line_links(ledger, note_lines)
    links = scans.unionByName(purges).unionByName(foreign)
    return links.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.filter(F.col("v") > F.col("u"))
        .join(low, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger node to the smaller one.
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = down.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = low.select("u", F.col("m").alias("v"))
    return linked.unionByName(own)


def _normalise(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge (u, v), u < v, hangs a leaf v off a center u, no center is also a
    leaf and no leaf has two centers. Then each star is exactly one connected part and its
    center is the part's smallest node, so the rounds can stop."""
    roles = edges.select(F.col("u").alias("node"), F.lit(1).alias("center"), F.lit(0).alias("leaf")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("center"), F.lit(1).alias("leaf"))
    )
    broken = (
        roles.groupBy("node")
        .agg(F.max("center").alias("c"), F.sum("leaf").alias("l"))
        .filter((F.col("l") > 1) | ((F.col("l") >= 1) & (F.col("c") == 1)))
    )
    return broken.limit(1).count() == 0


def node_components(edges: DataFrame) -> DataFrame:
    """(node, root): every node of an edge mapped to the smallest node of its connected part."""
    shared_dir(edges.sparkSession)
    current = _normalise(edges).checkpoint()
    while not _is_star_forest(current):
        current = _normalise(_small_star(_normalise(_large_star(current)))).checkpoint()
    # At the fixed point every edge is (root, member).
    roots = current.select(F.col("u").alias("root")).distinct()
    return current.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(
        roots.select(F.col("root").alias("node"), "root")
    ).distinct()


def command_parts(commands: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Distinct commands with ``part``: the root node of the part holding their note."""
    parts = node_components(command_edges(commands, ledger, note_lines))
    cmds = distinct_commands(commands).withColumn("_node", _note("note_id"))
    return cmds.join(parts.withColumnRenamed("node", "_node"), "_node", "left").select(
        *[c for c in cmds.columns if c != "_node"], F.coalesce("root", "_node").alias("part")
    )


def command_components(commands: DataFrame, ledger: DataFrame, note_lines: DataFrame) -> DataFrame:
    """Per command: its part's smallest seq (the part's id) and the part's command count."""
    tagged = command_parts(commands, ledger, note_lines)
    sizes = tagged.groupBy("part").agg(F.min("seq").alias("component"), F.count(F.lit(1)).alias("size"))
    return tagged.select("seq", "part").join(sizes, "part").select("seq", "component", "size")
