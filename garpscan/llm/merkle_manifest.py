"""A tamper-evident manifest of a dataset: a hash tree per source, and one over the sources.

Leaves are digests of whole records.  Every ``FANOUT`` neighbours are hashed
into their parent, which keeps a copy of its hash state from before each child.
A record that arrives from elsewhere is checked by folding: each parent on the
way to the root takes up the state kept before the record's place, and reads
only the replacement and the siblings to the right of it.

A source may hold most of the records, so its tree is cut into subtrees of
a few thousand nodes, each built in one task; their tops are the nodes of the next
such layer.  Ranks come from a stored range-partitioned table of digests; the
records themselves are never shuffled.

Defined results: nulls are part of a record and differ from empty values; the
null source is a source of its own and comes first; records that share an id
follow each other by their digests, a null id comes first; an empty dataset
gives no rows; columns that are not named as fields are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from garpscan.llm.tables import keep, run_folder

FANOUT = 3
#: Layers of a subtree that one task builds, over ``FANOUT**HEIGHT`` nodes.
HEIGHT = 8

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column | str) -> Column:
    """Hex SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` if null."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """An inner node: its digest, its children, and the hash state before each child."""

    def __init__(self, children: Sequence[bytes]) -> None:
        state = hashlib.sha256()
        self.children, self.before = children, []
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def replaced(self, slot: int, child: bytes) -> bytes:
        """The digest with another child in one slot."""
        state = self.before[slot].copy()
        state.update(b"".join([child, *self.children[slot + 1 :]]))
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return b"".join([*self.children[:slot], *self.children[slot + 1 :]])


def build_layers(nodes: Sequence[bytes], size: int, height: int) -> list[list[Parent]]:
    """The parents above the ``nodes`` of one subtree, layer by layer; ``size`` counts the whole tree's nodes.

    A tree that fits one subtree ends at a single node.  The subtrees of a
    larger one all have ``height`` layers, so that their tops lie on one layer.
    """
    layers: list[list[Parent]] = []
    while len(layers) < height and not (size <= FANOUT**height and len(nodes) == 1):
        layers.append([Parent(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes = [parent.digest for parent in layers[-1]]
    return layers


def way_up(layers: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """The parents above one node, and the slot that leads to it in each."""
    way = []
    for layer in layers:
        place, slot = divmod(place, FANOUT)
        way.append((layer[place], slot))
    return way


def fold(way: list[tuple[Parent, int]], digest: bytes) -> bytes:
    """The digest at the top of the way if ``digest`` stood at its bottom."""
    return reduce(lambda below, step: step[0].replaced(step[1], below), way, digest)


def ranked_leaves(records: DataFrame, folder: str) -> DataFrame:
    """Number the leaves of every tree from 0 by id: adds ``place`` and ``size``, the tree's leaves.

    ``records`` has tree, id, leaf and received.  Rows are sorted into ranges
    and numbered there; only the counts per tree and range are summed up.
    """
    in_range = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    order = ["tree", "id", "leaf", "received"]
    spread = records.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = keep(spread.withColumn("part", F.spark_partition_id()).withColumn("row", in_range), f"{folder}/leaves")
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("start"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("start") + F.col("row")).drop(
        "part", "row", "start"
    )


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {FANOUT**height}"))


def _digests(table: pa.Table) -> list[bytes]:
    return [x.encode() for x in table.column("leaf").to_pylist()]


def _layers(table: pa.Table, height: int) -> list[list[Parent]]:
    """The parents above a subtree's rows, which are in order."""
    return build_layers(_digests(table), table.column("size")[0].as_py(), height)


def block_tops(nodes: DataFrame, height: int) -> DataFrame:
    """One node per subtree: tree, place, leaf (its top's digest) and size, the subtrees of its tree."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        layers, first = _layers(table, height), table.slice(0, 1)
        digest = layers[-1][0].digest.decode() if layers else first.column("leaf")[0].as_py()
        return pa.table({
            "tree": first.column("tree"), "place": first.column("block"), "leaf": [digest],
            "size": [-(-first.column("size")[0].as_py() // FANOUT**height)],
        })

    # The digests received are of no use here, so they are not shuffled.
    part = _blocks(nodes.select("tree", "place", "leaf", "size"), height)
    return part.groupBy("tree", "block").applyInArrow(top, "tree string, place long, leaf string, size long")


#: A way from a node to the root: per layer the children of the parent and the slot, lowest first.
_WAY = "array<struct<children:array<string>,slot:int>>"
_WAYS_ARROW = pa.schema([
    ("tree", pa.string()), ("place", pa.int64()),
    ("way", pa.list_(pa.struct([("children", pa.list_(pa.string())), ("slot", pa.int32())]))),
    ("subroot", pa.string()),
])


def node_ways(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """The way of every node to the root: tree, place, way and subroot.

    ``above`` has the ways of the subtrees' tops, under the subtrees' numbers.
    """

    def ways(below: pa.Table, above: pa.Table) -> pa.Table:
        if not below.num_rows:  # The tree has no such layer.
            return _WAYS_ARROW.empty_table()
        below = below.sort_by("place")
        layers, (rest,), rows = _layers(below, height), above.to_pylist(), []
        for i, place in enumerate(below.column("place").to_pylist()):
            own = [
                {"children": [c.decode() for c in parent.children], "slot": slot} for parent, slot in way_up(layers, i)
            ]
            rows.append({"tree": rest["tree"], "place": place, "way": own + rest["way"], "subroot": rest["subroot"]})
        return pa.Table.from_pylist(rows, _WAYS_ARROW)

    return _blocks(nodes, height).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(
        ways, f"tree string, place long, way {_WAY}, subroot string"
    )


def _source_ways(subroots: DataFrame, folder: str, height: int) -> DataFrame:
    """The way of every source's subroot to the root: tree, place 0, way and subroot."""
    spark = subroots.sparkSession
    named = subroots.select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), "leaf", F.lit(None).cast("string").alias("received")
    )
    layers = [ranked_leaves(named, folder)]
    while not layers[-1].where(F.col("size") > FANOUT**height).isEmpty():
        layers.append(keep(block_tops(layers[-1], height), f"{folder}/tops-{len(layers)}"))
    ways = spark.createDataFrame([("", 0, [], None)], f"tree string, place long, way {_WAY}, subroot string")
    for layer in reversed(layers):
        ways = node_ways(layer, ways, height)
    return layers[0].select("place", F.col("id").alias("source"), "leaf").join(ways.drop("tree"), "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), "way", F.col("leaf").alias("subroot")
    )


def check_records(
    records: DataFrame, received: Column, fields: Sequence[str] = FIELDS, id_col: str = "doc_id",
    source_col: str = "source", height: int = HEIGHT,
) -> DataFrame:
    """Build the manifest of ``records`` and check against it what was received for each.

    ``received`` is the :func:`record_digest` of the received record.  Returns
    per record: the id, its ``leaf``, ``subroot`` and ``root``;
    ``proof_sha256``, the hash of all siblings on its way to the root;
    ``folded_root``, the root that the received record leads to; and
    ``verified``, whether that is the root.
    """
    folder = run_folder(records.sparkSession, "merkle-manifest")
    # A source's name behind a sign, so that the null source sorts first and is a key like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = ranked_leaves(
        records.select(
            tree.alias("tree"), F.col(id_col).cast("long").alias("id"), record_digest(*fields).alias("leaf"),
            received.alias("received"),
        ),
        f"{folder}/records",
    )
    # Each layer has some thousand times fewer nodes than the one below: a few are enough for any dataset.
    layers, subroots = [leaves], None
    while True:
        tops = keep(block_tops(layers[-1], height), f"{folder}/records/tops-{len(layers)}")
        done, rest = tops.where("size = 1"), tops.where("size > 1")
        subroots = done if subroots is None else subroots.unionByName(done)
        if rest.isEmpty():
            break
        layers.append(rest)
    by_source = keep(_source_ways(subroots, f"{folder}/sources", height), f"{folder}/sources/ways")
    ways = by_source
    for layer in reversed(layers[1:]):
        # Trees that end below this layer go straight to their source's way.
        ways = by_source.join(layer.select("tree").distinct(), "tree", "left_anti").unionByName(
            node_ways(layer, ways, height)
        )
    return _blocks(leaves, height).groupBy("tree", "block").cogroup(ways.groupBy("tree", "place")).applyInArrow(
        lambda below, above: _check_block(below, above, height),
        "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    ).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).withColumnRenamed(
        "id", id_col
    )


def _check_block(records: pa.Table, above: pa.Table, height: int) -> pa.Table:
    """Proof and folded root of every record of one subtree."""
    records = records.sort_by("place")
    layers, leaves, received = _layers(records, height), _digests(records), records.column("received").to_pylist()
    (top,) = above.to_pylist()
    rest = [(Parent([c.encode() for c in step["children"]]), step["slot"]) for step in top["way"]]
    upper_siblings = b"".join(parent.siblings(slot) for parent, slot in rest)
    highest = rest[-1][0].digest if rest else layers[-1][0].digest if layers else leaves[0]
    proofs, folded = [], []
    for place, digest in enumerate(received):
        way = way_up(layers, place)
        siblings = b"".join([*(parent.siblings(slot) for parent, slot in way), upper_siblings])
        proofs.append(hashlib.sha256(siblings).hexdigest())
        folded.append(None if digest is None else fold(way + rest, digest.encode()).decode())
    n = len(leaves)
    return pa.table({
        "id": records.column("id"), "leaf": records.column("leaf"), "subroot": pa.array([top["subroot"]] * n),
        "root": pa.array([highest.decode()] * n), "proof_sha256": pa.array(proofs),
        "folded_root": pa.array(folded, pa.string()),
    })
