"""A Merkle manifest of a dataset, kept as append logs.

A digest per record, paired up to one digest for the whole dataset, lets a
reader prove that a record belongs to the dataset from a few digests alone.
Every tree is written as a log: a node is appended as soon as all below it is
complete, so that the log is the tree's postorder.  Where a node lies follows
from how many leaves come before it, which makes a sibling an address instead
of a search.

Leaves are dealt to builders in aligned runs of 4096.  Each run is a complete
part of the tree, built and logged by one task; the roots of the runs are the
leaves of the next floor, until one node is left.  So no task sees more than
a run, whatever the size of a tree.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.graph import settled
from pricelens.llm.lookups import with_facts
from pricelens.session import fresh_path, ship_package
from pricelens.sources.tables import read_table

RUN_LEVELS = 12
STEPS = "array<struct<left: string, right: string>>"
_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])


def record_digest(*values: Column) -> Column:
    """SHA-256 of a record's values, each with its length in UTF-8 bytes, so
    that no two records share a digest; a missing value is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def append_run(leaves: list[str], levels: int) -> list[str]:
    """The log of one run: its leaves and the nodes above them, up to
    ``levels`` levels, in the order in which they are complete.  A node
    without a partner is hashed alone."""
    log, waiting, last = [], [], len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            partner = i >> level & 1
            if not partner and i < last:
                break
            node = sha256(((waiting.pop() if partner else "") + node).encode()).hexdigest()
            log.append(node)
        waiting.append(node)
    return log


def place(level, index, leaves: int):
    """Position in a log of ``leaves`` leaves of the node with this index on
    this level.  It is complete with its last leaf: two nodes come before for
    each earlier leaf, less one for each subtree still open then."""
    last = np.minimum((index + 1) << level, leaves) - 1
    return 2 * last - np.bitwise_count(last) + level


def _levels(size: int, run_levels: int) -> int:
    """Levels above the leaves of a run in a tree of ``size`` leaves."""
    return min((size - 1).bit_length(), run_levels)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``index`` within its ``tree``, in the given order, and
    the tree's ``size``.  Rows are sorted by ranges, so a tree that holds most
    rows is still numbered by many tasks."""
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = settled(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("_range"), within.alias("_row")))
    ranges = rows.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    ranges = ranges.select("tree", "_range", "_first", F.expr("sum(_n) OVER (PARTITION BY tree ORDER BY _range) - _n").alias("_before"),
                           F.expr("sum(_n) OVER (PARTITION BY tree)").alias("size"))
    return (rows.join(ranges, ["tree", "_range"]).withColumn("index", F.col("_row") - F.col("_first") + F.col("_before"))
            .drop("_range", "_row", "_first", "_before"))


def write_log(leaves: DataFrame, path: str, run_levels: int = RUN_LEVELS) -> DataFrame:
    """Build the trees over ``tree, index, size, digest`` rows, write their
    logs below ``path``, a folder per floor, and return ``tree, digest`` of
    the roots."""
    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("index")
        size = run["size"][0].as_py()
        log = append_run(run["digest"].to_pylist(), _levels(size, run_levels))
        return pa.table({"tree": run["tree"][:1], "run": run["run"][:1], "size": run["size"][:1],
                         "nodes": pa.array([log], pa.list_(pa.string()))})

    spark, width, floor, roots = leaves.sparkSession, 1 << run_levels, 0, []
    while True:
        runs = leaves.select("tree", "index", "size", "digest", F.shiftright("index", run_levels).alias("run"))
        runs.groupBy("tree", "run").applyInArrow(build, "tree string, run bigint, size bigint, nodes array<string>") \
            .write.parquet(f"{path}/floor={floor}")
        log = spark.read.parquet(f"{path}/floor={floor}")
        top = F.element_at("nodes", -1).alias("digest")
        roots.append(log.where(F.col("size") <= width).select("tree", top))
        rest = log.where(F.col("size") > width)
        if rest.isEmpty():
            break
        leaves = rest.select("tree", F.col("run").alias("index"), F.ceil(F.col("size") / width).alias("size"), top)
        floor += 1
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def add_proofs(leaves: DataFrame, path: str, above: DataFrame | None = None, run_levels: int = RUN_LEVELS) -> DataFrame:
    """Add ``steps`` to ``tree, index`` rows: what to put left and right of a
    node on each level on its way to the root, read from the log in ``path``.

    ``above`` gives further steps for the root of each ``tree``, where the
    trees are themselves leaves of another one.
    """
    spark, width = leaves.sparkSession, 1 << run_levels

    def read(rows: pa.Table, log: pa.Table) -> pa.Table:
        if not rows.num_rows or not log.num_rows:
            return pa.table({f.name: pa.array([], f.type) for f in rows.schema} | {"steps": pa.array([], pa.list_(_STEP))})
        run, size = log["run"][0].as_py(), log["size"][0].as_py()
        here = min(size - run * width, width)
        levels = _levels(size, run_levels)
        nodes = np.array(log["nodes"][0].as_py(), "U64")
        ends = log["above"][0].as_py() or []
        mine = rows["index"].to_numpy()[:, None] - run * width >> np.arange(levels)
        other = mine ^ 1
        there = other << np.arange(levels) < here
        sibling = np.where(there, nodes[np.where(there, place(np.arange(levels), other, here), 0)], "")
        sides = []
        for side, shown in (("left", other < mine), ("right", other > mine)):
            own = np.where(shown, sibling, "")
            further = np.tile(np.array([e[side] for e in ends], "U64"), (len(own), 1))
            sides.append(pa.array(np.hstack([own, further]).ravel().tolist(), pa.string()))
        steps = pa.StructArray.from_arrays(sides, fields=list(_STEP))
        offsets = pa.array(np.arange(rows.num_rows + 1) * (levels + len(ends)), pa.int32())
        return rows.append_column("steps", pa.ListArray.from_arrays(offsets, steps))

    floors = [spark.read.parquet(f"{path}/floor=0")]
    while not floors[-1].where(F.col("size") > width).isEmpty():
        floors.append(spark.read.parquet(f"{path}/floor={len(floors)}"))
    below = None
    for floor, log in reversed(list(enumerate(floors))):
        ended = log.where(F.col("size") <= width)
        ended = (ended.join(above.select("tree", F.col("steps").alias("above")), "tree", "left") if above is not None
                 else ended.withColumn("above", F.lit(None).cast(STEPS)))
        if below is not None:
            ended = ended.unionByName(log.where(F.col("size") > width).join(
                below.select("tree", F.col("index").alias("run"), F.col("steps").alias("above")), ["tree", "run"]))
        rows = leaves if floor == 0 else floors[floor - 1].where(F.col("size") > width).select("tree", F.col("run").alias("index"))
        schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
        below = (rows.withColumn("run", F.shiftright("index", run_levels)).groupBy("tree", "run").cogroup(ended.groupBy("tree", "run"))
                 .applyInArrow(read, f"{schema}, run bigint, steps {STEPS}").drop("run"))
    return below


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its steps lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def dataset_proofs(leaves: DataFrame, order: list[str], path: str, run_levels: int = RUN_LEVELS) -> DataFrame:
    """Log a tree per ``tree`` and one over all their roots below ``path``,
    and give every row its place and its proof.

    ``leaves`` has ``tree`` (text or missing), ``digest``, the columns to
    order by, and any others.  Added are ``index`` and ``size`` within the
    tree, ``subroot``, ``root`` and ``steps``, from the leaf to the root.
    Trees are ordered by the bytes of their names, the missing one first.
    Rows that are equal in the order are told apart by their digest.  A single
    leaf is its own root; an empty table gives no rows.
    """
    ship_package(leaves.sparkSession)
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    placed = settled(numbered(settled(named), [*order, "digest"]))
    if placed.isEmpty():
        return placed.select("*", *(F.lit(None).cast("string").alias(c) for c in ("subroot", "root")), F.lit(None).cast(STEPS).alias("steps"))
    roots = write_log(placed, f"{path}/trees", run_levels)
    tops = settled(numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]))
    root = write_log(tops, f"{path}/top", run_levels).first()["digest"]
    above = settled(add_proofs(tops, f"{path}/top", run_levels=run_levels).select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "steps"))
    proved = add_proofs(placed, f"{path}/trees", above, run_levels)
    sizes = placed.groupBy("tree").agg(F.count("*").alias("held"))
    return with_facts(proved, above.drop("steps").join(sizes, "tree"), "tree", "held").select(
        F.when(F.col("tree") != "", F.expr("substring(tree, 2)")).alias("tree"),
        *(c for c in proved.columns if c not in ("tree", "steps")), "subroot", F.lit(root).alias("root"), "steps")


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs for all documents, a tree per language; every seventh document
    is checked with an altered length, which its proof must expose."""
    docs = read_table(spark, folder, "documents")
    fields = lambda n_chars: record_digest(docs.doc_id, docs.source, docs.lang, n_chars, docs.text)
    altered = F.crc32(docs.doc_id.cast("string")) % 7 == 0
    leaf = fields(docs.n_chars)
    leaves = docs.select("doc_id", docs.lang.alias("tree"), leaf.alias("digest"),
                         F.when(altered, fields(docs.n_chars + 1)).alias("altered"))
    proved = dataset_proofs(leaves, ["doc_id"], fresh_path(spark, "merkle-log"))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return proved.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        fold(F.coalesce("altered", "digest"), F.col("steps")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
