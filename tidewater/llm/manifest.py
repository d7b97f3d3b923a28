"""A Merkle manifest of a document table, with proofs for single documents.

Each document is a leaf: the hash of its columns. Per language, leaves in order
of their ids are hashed in runs of eight, level by level, up to one subroot; the
subroots are hashed the same way up to the root. Who holds the root can check any
document with the siblings along its way up.

Only every third level is stored, as bands of up to 512 neighbouring nodes. A
proof needs the levels between as well: each band's are computed again from the
stored nodes below them, give their siblings, and are dropped. Ways up are built
from the top, once per band, and shared by all documents below.

A null is a value of its own in every column; a null language is a tree, before
all others. Repeated ids are ordered by their hashes; null ids come first. An
empty table has no root and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import stored

RUN, LEVELS = 8, 3
BAND = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*values: Column) -> Column:
    """Hash of a row: each value's length in bytes and itself, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``position``, from 0 within each ``tree``, and the tree's ``size``.

    Rows are sorted over all tasks; a task's rows of a tree start where those of
    the tasks before it end, so a tree of any size is spread out.
    """
    by = ["tree", *order]
    placed = stored(nodes.repartitionByRange(*by).sortWithinPartitions(*by)
                    .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")), "manifest-order")
    spans = placed.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("tree", "task", F.sum("rows").over(tree).alias("size"), (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(spans.hint("merge"), ["tree", "task"]).withColumn("position", F.col("row") + F.col("shift")).drop("task", "row", "shift")


def parents(hashes: Column) -> Column:
    """Hashes of each run of a list of hashes."""
    runs = F.sequence(F.lit(0), ((F.size(hashes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(hashes, i * RUN + 1, RUN), ""), 256))


def regenerated(band: DataFrame) -> DataFrame:
    """Add the levels above a band's nodes, ``level1`` to ``level3``, from those
    below; null above a tree's top."""
    band = band.withColumn("level0", F.transform("nodes", lambda node: node["hash"]))
    for i in range(LEVELS):
        band = band.withColumn(f"level{i + 1}", F.when(F.col("size") > RUN**i, parents(F.col(f"level{i}"))))
    return band


def stored_bands(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of all trees, lowest first, and the top of each tree.

    ``nodes`` has ``tree``, ``position``, ``size``, ``hash`` and ``about``.
    """
    bands = []
    while True:
        members = F.struct("position", "hash", "about")
        bands.append(stored(nodes.groupBy("tree", F.floor(F.col("position") / BAND).alias("band"), "size")
                            .agg(F.sort_array(F.collect_list(members)).alias("nodes")), "manifest-band"))
        top = F.coalesce(*[F.col(f"level{i}") for i in reversed(range(LEVELS + 1))])[0]
        nodes = regenerated(bands[-1]).select("tree", F.col("band").alias("position"), F.ceil(F.col("size") / BAND).alias("size"),
                                              top.alias("hash"), F.lit(None).cast("string").alias("about"))
        if bands[-1].filter(F.col("size") > BAND).isEmpty():
            return bands, nodes.select("tree", "hash")


def siblings(level: Column, place: Column) -> Column:
    """The hashes of a node's run before and after it, each joined."""
    before = place % RUN
    return F.struct(F.array_join(F.slice(level, place - before + 1, before), "").alias("before"),
                    F.array_join(F.slice(level, place + 2, F.lit(RUN - 1) - before), "").alias("after"))


def ways_up(bands: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``hash``, ``about`` and ``path`` of every lowest node, and columns of its
    tree. ``tops`` has each tree's ``path`` above its top and such columns."""
    kept = [name for name in tops.columns if name not in ("tree", "path")]
    above = tops.withColumn("band", F.lit(0).cast("long"))
    for depth, band in reversed(list(enumerate(bands))):
        def climb(node: Column, i: Column) -> Column:
            steps = [F.when(F.col("size") > RUN**k, siblings(F.col(f"level{k}"), (i / RUN**k).cast("int"))) for k in range(LEVELS)]
            return F.struct(node["position"].alias("band"), node["hash"].alias("hash"), node["about"].alias("about"),
                            F.concat(F.array_compact(F.array(*steps)), F.col("path")).alias("path"))
        joined = regenerated(band.join(above.hint("merge"), ["tree", "band"]))  # spread by band, also when small
        above = joined.select("tree", *kept, F.inline(F.transform("nodes", climb)))
        if depth:
            above = above.drop("hash", "about")
    return above.drop("tree", "band")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path of siblings."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def path_hash(path: Column) -> Column:
    """Hash of all siblings of a path, from the leaf up."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def proofs(documents: DataFrame, **about: Column) -> DataFrame:
    """``doc_id``, ``leaf``, ``path``, ``subroot`` and ``root`` of every document.

    ``path`` lists, from the leaf up, the joined hashes ``before`` and ``after``
    the node in its run. Further columns can be taken along as ``about``.
    """
    leaves = documents.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), leaf_hash(*map(F.col, FIELDS)).alias("hash"), "doc_id",
                              F.struct("doc_id", *[value.alias(name) for name, value in about.items()]).alias("about"))
    bands, subroots = stored_bands(numbered(leaves, ["doc_id", "hash"]).drop("doc_id"))
    trees = numbered(subroots.select(F.lit("").alias("tree"), "hash", F.col("tree").alias("about")), ["about"])
    upper, root = stored_bands(trees)
    above = ways_up(upper, root.select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<before:string,after:string>>").alias("path")))
    tops = above.select(F.col("about").alias("tree"), F.col("hash").alias("subroot"), "root", "path")
    return ways_up(bands, tops).select("about.*", F.col("hash").alias("leaf"), "path", "subroot", "root")


def audited(documents: DataFrame, received: str = "received") -> DataFrame:
    """Check what came back of each document's text against the manifest.

    ``documents`` are the originals, with the text as it came back in the column
    ``received``. ``verified`` says whether it still leads to the root.
    """
    came = leaf_hash(*[F.col(received if name == "text" else name) for name in FIELDS])
    found = proofs(documents, came=came).withColumn("folded_root", root_of(F.col("came"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
