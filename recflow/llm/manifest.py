"""A Merkle tree over documents, to prove later that a document is unchanged.

Every document becomes a leaf: the SHA-256 of its fields.  The leaves of each
language form a tree, and the trees' tops form one more tree, whose top is the
root that stands for the whole corpus.  Whoever has the root, a document and the
few digests beside its way up can check that document alone.

Only every sixth level is stored.  The levels between are computed anew from
the stored one below, one aligned subtree at a time, when proofs are taken from
them, and then dropped.  A subtree has a bounded number of nodes, so a large
language spreads over as many tasks as a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recflow.llm.staging import ordered, positions, staged

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 2  # nodes that make one node of the next level
LEVELS = 6  # from one stored level to the next
SUBTREE = FAN_OUT ** LEVELS

_PATH = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(fields: list[Column]) -> Column:
    """The digest of a document: each field's size in bytes, a colon and its text, or ``-`` for null."""
    spelt = [c.cast("string") for c in fields]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
                             for c in spelt]))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """A row per aligned subtree with its ``nodes`` in order and the levels above them."""
    kept = [c for c in nodes.columns if c not in ("tree", "width")]
    rows = (nodes.groupBy("tree", "width", F.expr(f"place div {SUBTREE}").alias("parent"))
            .agg(F.sort_array(F.collect_list(F.struct(*kept))).alias("nodes"))  # at most SUBTREE
            .withColumn("level_0", F.col("nodes.digest")))
    for height in range(LEVELS):
        below = F.col(f"level_{height}")
        firsts = F.sequence(F.lit(1), F.size(below), F.lit(FAN_OUT))
        above = F.transform(firsts, lambda i: digest(F.concat_ws("", F.slice(below, i, FAN_OUT))))
        # A tree ends at the level that has a single node.
        rows = rows.withColumn(f"level_{height + 1}",
                               F.when(F.col("width") > FAN_OUT ** height, above).otherwise(below))
    return rows


def stored_levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """The levels of all trees that are kept, from the leaves to the tops.

    ``leaves`` has ``place`` (from 0 within its ``tree``), ``digest`` and
    ``width``, the number of leaves of the tree.  Other columns stay on the lowest level.
    """
    levels = [leaves]
    while (levels[-1].agg(F.max("width")).first()[0] or 0) > 1:
        above = _subtrees(levels[-1]).select(
            "tree", F.col("parent").alias("place"), F.col(f"level_{LEVELS}")[0].alias("digest"),
            F.expr(f"(width + {SUBTREE - 1}) div {SUBTREE}").alias("width"))
        levels.append(staged(above, name))
    return levels


def _steps(place: Column) -> Column:
    """The digests beside the way up from the node at ``place`` of a subtree."""
    steps = []
    for height in range(LEVELS):
        level, at = F.col(f"level_{height}"), F.floor(place / FAN_OUT ** height).cast("int")
        nth = at % FAN_OUT
        steps.append(F.when(F.col("width") > FAN_OUT ** height, F.struct(
            F.concat_ws("", F.slice(level, at - nth + 1, nth)).alias("before"),
            F.concat_ws("", F.slice(level, at + 2, F.lit(FAN_OUT - 1) - nth)).alias("after"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its ``path`` to the root.

    ``tops`` has, per ``tree``, the ``path`` from its top and columns to hand down.
    """
    down = [c for c in tops.columns if c not in ("tree", "path")]
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for level in reversed(levels[:-1]):
        parents = above.select("tree", F.col("place").alias("parent"), "path", *down)
        above = (_subtrees(level).join(parents, ["tree", "parent"])
                 .select("*", F.posexplode("nodes").alias("_at", "_node"))
                 .select("tree", "_node.*", *down, F.concat(_steps(F.col("_at")), "path").alias("path")))
    if len(levels) == 1:
        above = levels[0].join(above.drop("place"), "tree")
    return above


def proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Rows of ``leaves`` with ``subroot``, ``root`` and the ``path`` that proves them.

    ``leaves`` has a ``digest``.  Each value of ``group`` has a tree of its own,
    null first; leaves follow ``order``, those that tie their digest.
    """
    line = positions(ordered(leaves, [F.col(group).asc_nulls_first(), *map(F.col, order), F.col("digest")],
                             "leaves"), "_at")
    # A tree goes by the position of its first leaf.
    trees = staged(line.groupBy(F.col(group).alias("_group"))
                   .agg(F.min("_at").alias("tree"), F.count(F.lit(1)).alias("width")), "trees")
    placed = staged(line.join(trees, F.col(group).eqNullSafe(F.col("_group")))
                    .withColumn("place", F.col("_at") - F.col("tree"))
                    .select("tree", "width", "place", "digest", *[c for c in leaves.columns if c != "digest"]),
                    "placed-leaves")
    levels = stored_levels(placed, "tree-levels")
    tops = positions(ordered(levels[-1].select(F.col("tree").alias("below"), "digest"), [F.col("below")],
                             "tree-tops"), "place")
    upper = stored_levels(tops.select(F.lit(0).cast("long").alias("tree"), "place", "digest", "below",
                                      F.lit(tops.count()).cast("long").alias("width")), "root-levels")
    root = upper[-1].select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))
    above = paths(upper, root).select(F.col("below").alias("tree"), F.col("digest").alias("subroot"),
                                      "root", "path")
    return paths(levels, staged(above, "tree-paths")).drop("tree", "width", "place")


def checked_documents(documents: DataFrame) -> DataFrame:
    """Whether documents are still as they were when the tree was made.

    ``documents`` has :data:`FIELDS` and ``received``, a struct of the same
    fields as they were read later; other columns are ignored.  Returns per row
    ``doc_id``, ``leaf``, ``subroot`` (top of its language's tree), ``root``,
    ``proof_sha256`` (digest of the digests beside its way up), ``folded_root``
    (the root that follows from ``received``) and ``verified``, whether both
    roots are equal.  Null fields and languages count as values of their own;
    rows with one ``doc_id`` are separate leaves.  An empty table gives no rows.
    """
    leaves = documents.select("doc_id", "lang", leaf_digest([F.col(f) for f in FIELDS]).alias("digest"),
                              leaf_digest([F.col(f"received.{f}") for f in FIELDS]).alias("received"))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return (proofs(leaves, "lang", ["doc_id"])
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                    digest(beside).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
