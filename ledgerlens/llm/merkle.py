"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf. Within a group leaves are ordered by id; runs of up to ``ARITY``
consecutive nodes become the digest of their joined digests until one is left, and the
groups' digests are combined in the same way. The built levels are stored as rows that
know their parent, so a recursive query can climb from the leaves to the root: on each
level it appends the siblings it meets and folds the digest of a received row upwards.

Leaves climb together with the others of their lowest run, whose way up is the same;
each keeps a folded digest of its own. Digests are SHA-256, stored as bytes and hashed
as lower-case hexadecimal text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources import stage_table

ARITY = 16
_DIGITS = 64
_STARTS_PER_LANE = 256
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_BEFORE = f"left(n.digests, {_DIGITS} * c.slot)"
_AFTER = f"substring(n.digests, {_DIGITS} * (c.slot + 1) + 1)"
_CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT start, parent, slot, lane_count, folded, siblings, subroot, digest FROM {{starts}}
  UNION ALL
  SELECT c.start, n.parent, n.slot, n.lane_count,
         transform(c.folded, f -> unhex(sha2(concat({_BEFORE}, lower(hex(f)), {_AFTER}), 256))),
         concat(c.siblings, unhex(concat({_BEFORE}, {_AFTER}))), coalesce(c.subroot, n.subroot), n.digest
  FROM climb c JOIN {{nodes}} n ON n.node = c.parent AND n.lane = pmod(xxhash64(c.start), c.lane_count)
)
SELECT start, folded, siblings, subroot, digest AS root FROM climb WHERE parent IS NULL
"""


def _text(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class Manifest:
    """The tree's lowest runs with their leaves, and the stored nodes above them."""

    starts: DataFrame
    nodes: DataFrame


def row_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 of a row: each value is ``-`` if null, else its length in UTF-8 bytes, a colon and the value."""
    texts = F.array(*(value.cast("string") for value in columns.values()))
    sized = F.transform(texts, lambda x: F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")))
    return _hashed(F.array_join(sized, ""))


def _sorted_ranges(rows: DataFrame, group: list[str], order: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` sorted over all tasks and stored with ``_part`` and ``_line``; and where the parts of each group begin.

    A group's part in one range of the order is numbered there and moved up by the rows
    before it, so a large group is numbered by many tasks. Null is a group.
    """
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stage_table(ranged.withColumn("_part", F.spark_partition_id()).withColumn("_line", F.monotonically_increasing_id()), name)
    parts = ranged.groupBy(F.col("_part").alias("_of"), *(F.col(c).alias(f"_{c}") for c in group)).agg(F.min("_line").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*(f"_{c}" for c in group))
    before = F.sum("_rows").over(whole.orderBy("_of").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_rows")
    return ranged, parts.select("*", (F.col("_first") - before).alias("_zero"), F.sum("_rows").over(whole).alias("total"))


def _node_name(tree: Column, height: Column, at: Column) -> Column:
    return F.concat_ws("/", tree, height, at)


def _levels(leaves: DataFrame, height: int, deepest: int, name: str) -> list[DataFrame]:
    """The levels above ``leaves`` (``tree``, ``at``, ``total``, ``digest``, ``below``), each stored; the last has no tree left with two nodes.

    ``digests`` are the joined digests of a node's children; ``below`` counts the lowest runs under it.
    """
    levels, size = [], deepest
    while size > 1:
        child = F.struct("at", "digest")
        runs = leaves.filter("total > 1").groupBy("tree", (F.expr(f"at div {ARITY}")).alias("_run")).agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(child)), lambda x: _text(x["digest"])), "").alias("digests"),
            F.sum("below").alias("below"), F.first("total").alias("total"),
        )
        height += 1
        leaves = stage_table(
            runs.select(
                "tree", F.lit(height).alias("height"), F.col("_run").alias("at"), F.expr(f"(total + {ARITY - 1}) div {ARITY}").alias("total"),
                _hashed(F.col("digests")).alias("digest"), "digests", "below",
            ),
            name,
        )
        levels.append(leaves)
        size = -(-size // ARITY)
    return levels


def build_manifest(leaves: DataFrame, group: str, order: str) -> Manifest:
    """The tree over ``leaves``, which have the columns ``group``, ``order``, ``leaf`` (a digest as bytes) and any others.

    Null is a group of its own and comes first, others in the order of their UTF-8 bytes.
    Leaves of one group that share an id are ordered by digest. Every leaf keeps its other
    columns; names do not clash with those of the tree.
    """
    member = F.struct(*(F.col(c) for c in leaves.columns)).alias("member")
    leaves = leaves.select(F.col(group).alias("grp"), F.col(order).alias("id"), F.col("leaf").alias("digest"), member)
    leaves, parts = _sorted_ranges(leaves, ["grp"], ["id", "digest"], "manifest_leaves")
    groups, group_parts = _sorted_ranges(parts.select(F.col("_grp").alias("group"), F.col("total").alias("leaves")).distinct(), [], ["group"], "manifest_groups")
    groups = groups.join(group_parts, F.col("_part") == F.col("_of")).select("group", (F.col("_line") - F.col("_zero")).alias("tree"), "leaves")
    largest, trees = groups.agg(F.max("leaves"), F.count("*")).first()

    # The lowest runs with their leaves; a leaf that is alone in its group is itself the group's digest.
    parts = parts.join(groups, F.col("_grp").eqNullSafe(F.col("group"))).select("_of", "_grp", "_zero", "tree", "leaves")
    leaves = leaves.join(parts, (F.col("_part") == F.col("_of")) & F.col("grp").eqNullSafe(F.col("_grp"))).withColumn("at", F.col("_line") - F.col("_zero"))
    by_run = leaves.groupBy("tree", F.expr(f"at div {ARITY}").alias("_run")).agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", "member"))).alias("members"), F.first("leaves").alias("leaves")
    )
    joined = F.array_join(F.transform("members", lambda x: _text(x["digest"])), "")
    by_run = by_run.select(
        "tree", F.lit(1).alias("height"), F.col("_run").alias("at"), F.expr(f"(leaves + {ARITY - 1}) div {ARITY}").alias("total"),
        F.when(F.col("leaves") == 1, F.col("members")[0]["digest"]).otherwise(_hashed(joined)).alias("digest"),
        F.lit("").alias("digests"), F.lit(1).cast("long").alias("below"),
        F.transform("members", lambda x: x["member"]).alias("members"), (F.col("leaves") == 1).alias("alone"),
    )
    by_run = stage_table(by_run, "manifest_runs")
    lower = _levels(by_run, 1, -(-(largest or 0) // ARITY), "manifest_level")
    nodes = ["tree", "height", "at", "total", "digest", "digests", "below"]
    inner = [by_run.select(*nodes), *(level.select(*nodes) for level in lower)]
    subroots = inner[0].filter("total = 1")
    for level in inner[1:]:
        subroots = subroots.union(level.filter("total = 1"))
    # Above the groups' digests the tree goes on; its own nodes have the tree number -1.
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(trees).cast("long").alias("total"), "digest", "below")
    upper = [level.select(*nodes) for level in _levels(tops, 0, trees, "manifest_top")]

    def linked(level: DataFrame) -> DataFrame:
        """A level with the names of its nodes and their parents, and the place among the parent's children."""
        inside, top = F.col("total") > 1, F.col("tree") < 0
        at = F.when(inside, F.col("at")).otherwise(F.col("tree"))
        parent = F.when(inside, _node_name(F.col("tree"), F.col("height") + 1, F.expr(f"at div {ARITY}"))).when(
            ~top & F.lit(trees > 1), _node_name(F.lit(-1), F.lit(1), F.expr(f"tree div {ARITY}"))
        )
        return level.withColumns({
            "node": _node_name(F.col("tree"), F.col("height"), F.col("at")), "parent": parent,
            "slot": F.pmod(at, F.lit(ARITY)).cast("int"), "subroot": F.when(~inside & ~top, F.col("digest")),
        })

    above = [linked(level) for level in (*inner[1:], *upper)]
    lanes = F.expr(f"(below + {_STARTS_PER_LANE - 1}) div {_STARTS_PER_LANE}")
    kept = ["node", "parent", "slot", "subroot", "digest", "digests", "below"]
    rows = linked(by_run).select(*kept).filter("false")
    for level in above:
        rows = rows.union(level.select(*kept))
    # A node near the root is met by very many climbing rows; it is stored once for each lane of them.
    parents = rows.select(F.col("node").alias("_node"), lanes.alias("lane_count"))
    rows = rows.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), lanes - 1)))

    def with_lanes(children: DataFrame) -> DataFrame:
        found = children.join(parents, F.col("parent") == F.col("_node"), "left").drop("_node")
        return found.withColumn("lane_count", F.coalesce("lane_count", F.lit(1).cast("long")))

    starts = with_lanes(linked(by_run)).withColumn("start", F.col("node"))
    return Manifest(starts, stage_table(with_lanes(rows), "manifest_nodes"))


def climb(manifest: Manifest, received: str = "leaf") -> DataFrame:
    """For every leaf its columns and ``subroot``, ``root``, ``siblings`` (all digests needed to prove it) and ``folded_root``.

    ``folded_root`` comes from the leaf's column ``received``, the digest of the row as it
    arrived, and the stored siblings. It equals ``root`` only if the row is unchanged.
    """
    spark = manifest.starts.sparkSession
    members = F.col("members")

    def folded(x: Column, place: Column) -> Column:
        run = F.transform(members, lambda y, n: _text(F.when(n == place, y[received]).otherwise(y["leaf"])))
        return F.when(F.col("alone"), x[received]).otherwise(_hashed(F.array_join(run, "")))

    starts = manifest.starts.withColumn("folded", F.transform(members, folded)).withColumn("siblings", F.lit(b""))
    # The limit guards against endless queries. This one ends at the root, whatever the number of rows.
    limit = spark.conf.get(_ROW_LIMIT, None)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        top = stage_table(spark.sql(_CLIMB, starts=starts, nodes=manifest.nodes), "manifest_proofs")
    finally:
        spark.conf.unset(_ROW_LIMIT) if limit is None else spark.conf.set(_ROW_LIMIT, limit)
    top = top.join(manifest.starts.select("start", "members"), "start")
    each = top.select(F.posexplode("members").alias("place", "leaf"), "members", "folded", "siblings", "subroot", "root")
    beside = F.filter(members, lambda x, n: n != F.col("place"))
    own = F.aggregate(beside, F.lit(b""), lambda found, x: F.concat(found, x["leaf"]))
    return each.select("leaf.*", "subroot", "root", F.concat(own, "siblings").alias("siblings"), F.col("folded")[F.col("place")].alias("folded_root"))


def verify_rows(rows: DataFrame, fields: list[str], received: dict[str, str], group: str = "source", order: str = "doc_id") -> DataFrame:
    """Check rows as they were received against the manifest of the rows as they were published.

    ``fields`` are hashed; ``received`` names, for fields that arrived separately, the
    column with the received value. One result row per input row: ``order``, the digests
    ``leaf``, ``subroot`` and ``root``, ``proof_sha256`` of all siblings from the leaf up,
    ``folded_root`` and ``verified``. An empty table has an empty result, and rows that
    are repeated are leaves of their own.
    """
    published = {name: F.col(name) for name in fields}
    arrived = {name: F.col(received.get(name, name)) for name in fields}
    leaves = rows.select(F.col(group).alias("group"), F.col(order).alias("id"), row_digest(published).alias("leaf"), row_digest(arrived).alias("arrived"))
    proofs = climb(build_manifest(stage_table(leaves, "row_digests"), "group", "id"), "arrived")
    return proofs.select(
        F.col("id").alias(order), *(_text(F.col(c)).alias(c) for c in ("leaf", "subroot", "root")),
        F.sha2(_text(F.col("siblings")), 256).alias("proof_sha256"), _text(F.col("folded_root")).alias("folded_root"),
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
