"""A Merkle tree over the records of a dataset, with a proof for every record.

Records of a group are ranked, and the base-8 digits of their ranks say where they hang in
the tree. Blocks of ``8 ** DIGITS`` records are rolled up on their own: the last digit is
grouped away first, nesting eight records in the node above them, then the next one, until
a block is one nested row. Unfolding that row again gives each record its siblings on the way
up. The blocks of a group are the records of a tree ``DIGITS`` levels higher, and so are
the groups in the end, so no row ever holds more than a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.operators.relational import rank_within_groups
from lodestar.session import stored

FANOUT = 8
DIGITS = 4
BLOCK = FANOUT ** DIGITS

#: Siblings of one level as text: digests to the left and to the right.
LEVEL = "struct<left:string,right:string>"


def record_digest(*columns: str | Column) -> Column:
    """SHA-256 over the columns' values, each as byte count, colon and text, or ``-`` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings of a proof, level by level, left to right."""
    joined = F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")
    return F.sha2(joined.cast("binary"), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a record's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(
        F.concat(level["left"], below, level["right"]).cast("binary"), 256))


def _blocks(records: DataFrame) -> DataFrame:
    """One row per block: ``group``, ``block``, its ``digest`` and all below it as nested ``nodes``.

    ``records`` hold ``group``, ``rank`` (from 0), ``digest`` and ``item``.
    """
    digits = [f"digit{i}" for i in range(DIGITS)]
    nodes = records.select(
        "group", F.expr(f"rank DIV {BLOCK}").alias("block"),
        *(F.expr(f"rank DIV {FANOUT ** i} % {FANOUT}").alias(d) for i, d in enumerate(digits)),
        "digest", F.col("item").alias("nodes")).repartition("group", "block")
    for i, digit in enumerate(digits):
        higher = ["block", *digits[i + 1:]]
        nodes = nodes.groupBy("group", *higher).agg(
            F.sort_array(F.collect_list(F.struct(digit, "digest", "nodes"))).alias("nodes"))
        # Ranks have no gaps, so a first node with a single child is alone on its level: the top.
        alone = (F.size("nodes") == 1) & (F.greatest(*higher, F.lit(0)) == 0)
        nodes = nodes.withColumn("digest", F.when(alone, F.col("nodes")[0]["digest"]).otherwise(
            F.sha2(F.array_join(F.col("nodes")["digest"], "").cast("binary"), 256)))
    return nodes


def _unfolded(blocks: DataFrame) -> DataFrame:
    """(item, subroot, root, proof) of every record in the blocks, which know the proof ``above`` them."""
    level = blocks.select("subroot", "root", "nodes", F.col("above").alias("proof"), (F.col("block") == 0).alias("first"))
    for i in reversed(range(DIGITS)):
        digests = F.col("siblings")["digest"]
        around = F.struct(F.array_join(F.slice(digests, F.lit(1), F.col("at")), "").alias("left"),
                          F.array_join(F.slice(digests, F.col("at") + 2, F.lit(FANOUT)), "").alias("right"))
        alone = F.col("first") & (F.size("siblings") == 1)
        level = level.withColumnRenamed("nodes", "siblings").select("*", F.posexplode("siblings").alias("at", "node"))
        level = level.select(
            "subroot", "root", F.col("node")["nodes"].alias("nodes"),
            F.when(alone, F.col("proof")).otherwise(F.concat(F.array(around), "proof")).alias("proof"),
            (F.col("first") & (F.col("at") == 0)).alias("first"))
    return level.select(F.col("nodes").alias("item"), "subroot", "root", "proof")


def _proofs(records: DataFrame, grouped: bool) -> DataFrame:
    """(item, subroot, root, proof) of every record, from trees that are ``DIGITS`` levels higher each time."""
    blocks = stored(_blocks(records), "merkle-blocks")
    place = F.struct("group", "block").alias("item")
    if blocks.where("block > 0").isEmpty():
        blocks = blocks.withColumn("subroot", F.col("digest"))
        if not grouped:
            return _unfolded(blocks.withColumns({"root": F.col("digest"), "above": F.array().cast(f"array<{LEVEL}>")}))
        ranked = rank_within_groups(blocks.select("digest", place), [], [F.col("item.group")], "rank", "long")
        above = _proofs(ranked.select(F.lit(0).alias("group"), F.expr("rank - 1").alias("rank"), "digest", "item"),
                        grouped=False).drop("subroot")
    else:
        above = _proofs(blocks.select("group", F.col("block").alias("rank"), "digest", place), grouped)
    above = above.withColumnRenamed("proof", "above")
    same = blocks["group"].eqNullSafe(above["item.group"]) & (blocks["block"] == above["item.block"])
    return _unfolded(blocks.join(above, same).drop(above["item"]).drop(blocks["digest"]))


def merkle_proofs(records: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``, the siblings from the record up to the root.

    ``records`` hold a ``digest`` (see :func:`record_digest`) and any further narrow columns, all
    of which are returned. Records of a group are ordered by ``order``, nulls first and equal ones
    by digest. While a group has several nodes, each eight in a row are replaced by the
    digest of their digests. What is left is the group's subroot, and the subroots, ordered by
    group (null first), give the root in the same way. A single record is its own root; repeated
    rows are records of their own. An empty table has no proofs.

    Check a record later with :func:`folded`: its new digest and the stored proof
    give the root only if the record hasn't changed.
    """
    # Stored, so that ranking doesn't read and hash the texts again.
    items = stored(records.select(F.struct(*records.columns).alias("item")), "merkle-records")
    items = items.select(F.col("item")[group].alias("group"), F.col("item.digest").alias("digest"), "item")
    ranked = rank_within_groups(items, ["group"], [*(F.col("item")[c] for c in order), F.col("digest")], "rank", "long")
    return _proofs(ranked.withColumn("rank", F.expr("rank - 1")), grouped=True).select("item.*", "subroot", "root", "proof")
