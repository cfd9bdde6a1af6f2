"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each row that it belongs to it.

Rows are the leaves of one tree for each group (a language, say); the roots of these trees are the leaves
of another, whose root stands for the dataset.  Who holds the root can check any row by its proof, the
digests beside its way up.  Proofs come from pointer jumping: every node first knows its parent and the
digest beside it; a join of the nodes with those they point at doubles the distance, until all leaves
know their whole way, in as many joins as the logarithm of the tree's height.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelab.operators.rows import consecutive_position, materialize

#: So many levels of a tree are built at once, from blocks of 2 ** LEVELS neighbours.
LEVELS = 10
#: A step of a proof is where the digest beside a node lies, and that digest (32 bytes).
ALONE, LEFT, RIGHT = b"\0", b"\1", b"\2"
STEP = 33


def hex_text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row, in hex; lengths before the values keep different rows apart."""
    text = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def steps(path: Column) -> Column:
    """The steps of a proof, from the leaf up."""
    count = F.floor(F.octet_length(path) / STEP).cast("int")
    return F.transform(F.slice(F.sequence(F.lit(0), count), 1, count), lambda i: F.substring(path, i * STEP + 1, F.lit(STEP)))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest (hex) leads to by its proof."""
    def parent(node: Column, step: Column) -> Column:
        side, beside = F.substring(step, 1, 1), hex_text(F.substring(step, 2, STEP - 1))
        return F.sha2(F.when(side == F.lit(LEFT), F.concat(beside, node)).when(side == F.lit(RIGHT), F.concat(node, beside)).otherwise(node), 256)

    return F.aggregate(steps(path), leaf, parent)


def proof_digest(path: Column) -> Column:
    """SHA-256 over the digests (hex) in a proof, from the leaf up."""
    beside = F.filter(steps(path), lambda step: F.substring(step, 1, 1) != F.lit(ALONE))
    return F.sha2(F.array_join(F.transform(beside, lambda step: hex_text(F.substring(step, 2, STEP - 1))), ""), 256)


def tree_nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Pointers, roots and the greatest height of the trees over ``leaves`` (tree, size of the tree, place in it
    from 0, digest).

    A pointer is a node below the root (tree, level, place) with its path, here one step to its parent.
    """
    def parents(nodes: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
        return F.transform(pairs, lambda i: F.unhex(F.sha2(F.concat(
            hex_text(F.get(nodes, 2 * i)), F.coalesce(hex_text(F.get(nodes, 2 * i + 1)), F.lit(""))), 256)))

    height = F.when(F.col("size") > 1, F.length(F.bin(F.col("size") - 1))).otherwise(0)
    highest = leaves.agg(F.coalesce(F.max(height), F.lit(0))).first()[0]
    pointers, roots, nodes = [], [], leaves.select("tree", height.alias("height"), "place", "digest")
    for base in range(0, max(highest, 1), LEVELS):
        new = F.least(F.col("height") - base, F.lit(LEVELS))
        blocks = nodes.groupBy("tree", "height", F.shiftright("place", LEVELS).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        built = materialize(blocks.select("tree", "height", "block", F.aggregate(
            F.slice(F.array(*map(F.lit, range(LEVELS))), 1, new), F.array(F.col("nodes.digest")),
            lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1))))).alias("levels")), "tree_levels")

        def pointer(level: Column, place: Column, nodes: Column) -> Column:
            beside = F.get(nodes, place.bitwiseXOR(F.lit(1)))
            step = F.when(beside.isNull(), F.lit(ALONE + bytes(STEP - 1))).otherwise(
                F.concat(F.when(place % 2 == 1, F.lit(LEFT)).otherwise(F.lit(RIGHT)), beside))
            width = F.call_function("shiftleft", F.lit(1).cast("bigint"), LEVELS - level)
            return F.struct((level + base).alias("level"), (F.col("block") * width + place).alias("place"), step.alias("path"))

        below = F.slice("levels", 1, F.size("levels") - 1)
        pointers.append(built.select("tree", F.inline(F.flatten(F.transform(below, lambda nodes, level: F.transform(
            nodes, lambda _, place: pointer(level, place, nodes)))))))
        top = F.get(F.element_at("levels", -1), F.lit(0)).alias("digest")
        roots.append(built.filter(F.col("height") <= base + LEVELS).select("tree", top))
        nodes = built.filter(F.col("height") > base + LEVELS).select("tree", "height", F.col("block").alias("place"), top)
    for part in pointers[1:]:
        pointers[0] = pointers[0].union(part)
    for part in roots[1:]:
        roots[0] = roots[0].union(part)
    return pointers[0], roots[0], highest


def proofs(leaves: DataFrame) -> DataFrame:
    """tree, place, path and top (the tree's root digest) of each leaf; see ``tree_nodes`` for ``leaves``.

    After each pass, nodes point twice as far up.  Only those on levels that later passes start from or
    point at are kept, so the passes together handle few more rows than there are leaves.
    """
    pointers, roots, height = tree_nodes(leaves)
    distance = 1
    while distance < height:
        level = F.col("level") % (2 * distance)
        above = pointers.filter(level == distance).select(
            F.col("tree").alias("t"), F.col("level").alias("l"), F.col("place").alias("p"), F.col("path").alias("further"))
        pointers = materialize(pointers.filter(level == 0).join(
            above, (F.col("tree") == F.col("t")) & (F.col("level") + distance == F.col("l"))
            & (F.shiftright("place", distance) == F.col("p")), "left").select(
            "tree", "level", "place", F.concat("path", F.coalesce("further", F.lit(b""))).alias("path")), "pointers")
        distance *= 2
    paths = pointers.filter("level = 0").select(F.col("tree").alias("t"), F.col("place").alias("p"), "path")
    tops = roots.select(F.col("tree").alias("r"), F.col("digest").alias("top"))
    return leaves.select("tree", "place").join(paths, (F.col("tree") == F.col("t")) & (F.col("place") == F.col("p")), "left").join(
        tops, F.col("tree") == F.col("r")).select("tree", "place", F.coalesce("path", F.lit(b"")).alias("path"), "top")


def build_manifest(docs: DataFrame, leaf: Column, group: str = "lang", order: str = "doc_id", keep: Sequence[Column] = ()) -> DataFrame:
    """The manifest of ``docs``: for each row its ``order`` column, the columns ``keep``, leaf, subroot, root (hex) and path.

    ``leaf`` is a row's digest in hex, as ``row_digest`` gives it.  Leaves lie by ``order`` in the tree of
    their ``group``, nulls first and ties by digest; null is a group too.  Two neighbours make a parent, a
    last one without a neighbour makes one alone.  Repeated rows are leaves each; no rows give no manifest.
    """
    rows = materialize(docs.select(F.col(group).alias("group"), F.col(order).alias("key"), F.unhex(leaf).alias("digest"),
                                   F.struct(F.lit(True).alias("row"), *keep).alias("kept")), "leaves")
    numbered = consecutive_position(rows, ["group", "key", "digest"])
    groups = numbered.groupBy(F.col("group").alias("g")).agg(F.min("position").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = materialize(numbered.join(groups, F.col("group").eqNullSafe(F.col("g"))).select(
        "tree", "size", (F.col("position") - F.col("tree")).alias("place"), "digest", "key", "kept"), "placed_leaves")

    within = materialize(proofs(leaves.select("tree", "size", "place", "digest")), "proofs")
    tops = consecutive_position(within.filter("place = 0").select(F.col("tree").alias("of"), F.col("top").alias("digest")), ["of"], name="place")
    across = proofs(tops.select(F.lit(0).cast("bigint").alias("tree"), F.lit(tops.count()).cast("bigint").alias("size"), "place", "digest"))
    roots = tops.select("of", F.col("place").alias("at")).join(
        across.select("place", F.col("path").alias("further"), F.col("top").alias("root")), F.col("at") == F.col("place")).select("of", "further", "root")
    return leaves.join(within, ["tree", "place"]).join(roots, F.col("tree") == F.col("of")).select(
        F.col("key").alias(order), *[F.col("kept")[name].alias(name) for name in rows.schema["kept"].dataType.names[1:]], hex_text(F.col("digest")).alias("leaf"), hex_text(F.col("top")).alias("subroot"),
        hex_text(F.col("root")).alias("root"), F.concat("path", "further").alias("path"))


def check_rows(docs: DataFrame, recorded: Sequence[Column], found: Sequence[Column]) -> DataFrame:
    """Which rows still are what the manifest says, given their fields as ``recorded`` in it and as ``found`` now.

    Returns doc_id, leaf, subroot, root, proof_sha256, folded_root (where the row as found leads to) and verified.
    """
    manifest = build_manifest(docs, row_digest(*recorded), keep=[row_digest(*found).alias("found")])
    return manifest.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
                           fold(F.col("found"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
