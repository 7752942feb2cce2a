"""Near-duplicate documents: an LSH forest over MinHash signatures.

A document is the set of its distinct runs of five words (lower-cased in
A-Z). Two documents are linked if their sets' intersection is at least 85 %
of their union; linked documents, directly or through others, form a group.

1. Each set gets a MinHash signature. Equal sets are one node from here on.
2. The signature is cut into trees of eight values. Each tree orders all nodes
   by its values; neighbours in that order with a long enough common prefix
   are candidates.
3. Regions with a common prefix may be crowded with half-similar nodes that
   separate true pairs. So each node is also paired with the node in the middle
   of its region, at growing depths: the one most alike its own neighbours.
4. The signatures of candidates are compared, and what is left is confirmed on
   the full sets.
5. In a crowd, pairs that are neither neighbours nor with a centre remain. So
   regions that still hold several groups are searched to the bottom: similar
   sets always share one of their rarest members, by exact counts in the crowd.
   A node with enough members that no other group has needs no further look.

A null or empty text has an empty set and is linked with nothing; so is a row
without an id, which is always kept. Rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm import known_keys
from ledgerline.llm.hashing import WordHashes, run_hashes
from ledgerline.operators.components import connected_components
from ledgerline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 85
TREES = 16
TREE_VALUES = 8
DEPTHS = (4, 6, 8)
SIGNATURE_VALUES = TREES * TREE_VALUES
_ROWS_AT_ONCE = 500
#: Pairs at the limit of similarity agree in 109 of 128 values, with a standard deviation of 4.
LEAST_EQUAL_VALUES = 88

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, SIGNATURE_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, SIGNATURE_VALUES, np.uint64)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs; a short text is one run."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(run_hashes(hashes.of(words), min(SHINGLE_WORDS, len(words))))


def signature(members: np.ndarray) -> np.ndarray:
    """Smallest value of each of the hash functions over the set, in 16 bits."""
    smallest = np.full(SIGNATURE_VALUES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(members), 1024):
        block = members[start : start + 1024] * _FACTORS[:, None]
        block += _OFFSETS[:, None]
        np.minimum(smallest, block.min(axis=1), out=smallest)
    return (smallest * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16)


def _sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        counts, keys, signatures = [], [], []
        for text in batch.column("text"):
            members = shingles(text.as_py(), hashes)
            counts.append(len(members))
            keys.append(xxhash.xxh3_128_digest(members.tobytes()) if len(members) else None)
            signatures.append(signature(members).tobytes() if len(members) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "signature"],
        )


def _neighbour_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From one sorted stretch of the trees, the nodes that share a prefix with a neighbour.

    The first and last node of the stretch always stay, since their other
    neighbour is in another stretch; their regions bring them together.
    """
    # The last two rows are seen again with the next batch: one to be judged, one as its neighbour.
    rows: pa.Table | None = None
    judged = 0
    for batch in batches:
        if batch.num_rows:
            arrived = pa.Table.from_batches([batch])
            rows = arrived if rows is None else pa.concat_tables([rows, arrived])
            yield from _near_neighbours(rows, judged, len(rows) - 1)
            judged = min(len(rows) - 1, 1)
            rows = rows.slice(len(rows) - 1 - judged)
    if rows is not None:
        yield from _near_neighbours(rows, judged, len(rows))


def _near_neighbours(rows: pa.Table, first: int, end: int) -> list[pa.RecordBatch]:
    """Those of the rows from ``first`` to ``end`` that stay, with the node ``before`` if it is near."""
    tree = rows["tree"].to_numpy()
    values = np.frombuffer(b"".join(rows["values"].to_pylist()), np.uint16).reshape(-1, TREE_VALUES)
    shared = np.cumprod(values[1:] == values[:-1], axis=1).sum(axis=1)
    close = (shared >= DEPTHS[0]) & (tree[1:] == tree[:-1])
    follows = np.concatenate([[False], close])
    stays = follows | np.concatenate([close, [False]])
    stays[[0, -1]] = True
    chosen = np.arange(first, end)[stays[first:end]]
    node = rows["node"].to_pylist()
    before = pa.array([node[i - 1] if follows[i] else None for i in chosen.tolist()], pa.binary())
    # How much of the order the node shares with both neighbours: more in the middle of a crowd.
    alike = np.concatenate([[0], shared * close]) + np.concatenate([shared * close, [0]])
    found = rows.select(["tree", "values", "node"]).take(pa.array(chosen))
    found = found.append_column("before", before).append_column("alike", pa.array(alike[chosen].astype(np.int32)))
    return found.combine_chunks().to_batches()


def _alike_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree well enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left, right = (
            np.frombuffer(b"".join(batch.column(side).to_pylist()), np.uint16).reshape(-1, SIGNATURE_VALUES)
            for side in ("left_signature", "right_signature")
        )
        yield batch.select(["left", "right", "a", "b"]).filter(pa.array((left == right).sum(axis=1) >= LEAST_EQUAL_VALUES))


def forest(nodes: DataFrame) -> DataFrame:
    """``tree``, ``values``, ``node`` (``set_key``), neighbour ``before`` and prefixes ``alike`` of nodes near others."""
    trees = F.array(*[
        F.struct(F.lit(t).alias("tree"), F.substring("signature", t * TREE_VALUES * 2 + 1, TREE_VALUES * 2).alias("values"))
        for t in range(TREES)
    ])
    return (
        nodes.select(F.col("set_key").alias("node"), F.inline(trees))
        .repartitionByRange("tree", "values", "node")
        .sortWithinPartitions("tree", "values", "node")
        .mapInArrow(_neighbour_batches, "tree int, values binary, node binary, before binary, alike int")
        .checkpoint()
    )


def candidate_pairs(close: DataFrame) -> DataFrame:
    """Distinct pairs ``left``, ``right`` of nodes that the forest brings together."""
    middle = F.sum("alike").over(Window.partitionBy("node"))
    regions = close.select("node", "tree", "values", middle.alias("middle")).select(
        "node", "middle",
        F.explode(F.array(*[F.xxhash64("tree", F.lit(d), F.substring("values", 1, 2 * d)) for d in DEPTHS])).alias("region"),
    )
    centres = regions.groupBy("region").agg(F.max(F.struct("middle", "node"))["node"].alias("other"))
    to_centres = regions.join(centres, "region").select("node", "other")
    neighbours = close.where("before IS NOT NULL").select("node", F.col("before").alias("other"))
    return (
        to_centres.union(neighbours)
        .where("node != other")
        .select(F.least("node", "other").alias("left"), F.greatest("node", "other").alias("right"))
        .distinct()
    )


def member_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``set_key`` and ``members`` of the documents with these ids, each set once, and of a few others.

    Only a table of bits goes to the texts, which are many times larger and stay where they are.
    """
    wanted = known_keys.table_of(ids.select(F.xxhash64("doc_id")))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for whole in batches:
            chosen = whole.filter(pa.array(known_keys.may_occur(wanted.value, whole.column("key").to_numpy())))
            for start in range(0, chosen.num_rows, _ROWS_AT_ONCE):
                found = [shingles(text.as_py(), hashes) for text in chosen.column("text").slice(start, _ROWS_AT_ONCE)]
                ends = np.cumsum([0] + [len(members) for members in found]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([xxhash.xxh3_128_digest(members.tobytes()) for members in found], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64))),
                    ],
                    ["set_key", "members"],
                )

    return (
        documents.select("text", F.xxhash64("doc_id").alias("key"))
        .mapInArrow(sets, "set_key binary, members array<long>")
        .dropDuplicates(["set_key"])
    )


def _shared_members(table: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Members that other groups may have too, of the sets that have few of their own."""

    def shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = members.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            values = members.flatten().to_numpy()
            common = known_keys.may_occur(table.value, values)
            own = sizes - np.bincount(row[common], minlength=len(sizes))
            common &= (own < _most_looked_at(sizes))[row]
            rows = batch.select(["set_key", "group", "size"]).take(pa.array(row[common]))
            yield rows.append_column("member", pa.array(values[common]))

    return shared


def _most_looked_at(sizes: np.ndarray) -> np.ndarray:
    """So many of a set's rarest members that any similar set has one of them."""
    return sizes - (sizes * LEAST_PERCENT + 99) // 100 + 1


def crowded_pairs(documents: DataFrame, close: DataFrame, of_sets: DataFrame) -> DataFrame:
    """Distinct pairs of nodes in crowded regions that may be similar but are in different groups.

    ``of_sets`` has ``set_key``, ``doc_id`` and ``component`` of every node.
    """
    region = F.xxhash64("tree", F.expr(f"substring(values, 1, {2 * DEPTHS[0]})"))
    placed = close.select(F.col("node").alias("set_key"), region.alias("region")).join(of_sets, "set_key")
    crowded = placed.groupBy("region").agg(
        F.count("*").alias("size"), F.min("component").alias("lowest"), F.max("component").alias("highest")
    ).where("size > 2 AND lowest != highest")
    nodes = placed.join(crowded, "region", "left_semi").select("set_key", "doc_id", "component").distinct().checkpoint()
    groups = nodes.groupBy("component").agg(F.count("*").alias("nodes"))
    grouped = nodes.join(groups, "component").select("set_key", F.struct("nodes", "component").alias("group"))
    crowd = member_sets(documents, nodes).join(grouped, "set_key").withColumn("size", F.size("members").cast("long")).checkpoint()

    shared = (
        crowd.select("group", F.explode("members").alias("member"))
        .groupBy("member")
        .agg(F.count("*").alias("sets"), F.max("group").alias("largest"), F.min("group").alias("smallest"))
        .where("largest != smallest")
        .select("member", "sets", "largest")
        .checkpoint()
    )
    of_set = Window.partitionBy("set_key")
    rare = (
        crowd.mapInArrow(_shared_members(known_keys.table_of(shared)), f"set_key binary, group {crowd.schema['group'].dataType.simpleString()}, size long, member long")
        .join(shared, "member")
        # Members that no other group has come first in a set's order.
        .withColumn("place", F.col("size") - F.count("*").over(of_set) + F.row_number().over(of_set.orderBy("sets", "member")))
        .where(f"place <= size - ceil(size * {LEAST_PERCENT} / 100) + 1")
        .checkpoint()
    )
    # Of two similar sets the smaller has one of even fewer members in common with the larger.
    # A member's largest group stands on one side only, so its nodes never meet each other.
    overlap = 2 * LEAST_PERCENT / (100 + LEAST_PERCENT)
    in_smaller = F.col("place") <= F.col("size") - F.floor(F.col("size") * overlap) + 1
    both, one = F.array(F.lit(True), F.lit(False)), lambda smaller: F.array(F.lit(smaller))
    left = rare.where("group != largest").withColumn("smaller", F.explode(F.when(in_smaller, both).otherwise(one(False))))
    right = rare.withColumn("smaller", F.explode(F.when(in_smaller, both).otherwise(one(True))))
    left = left.select("member", "smaller", *[F.col(c).alias(f"left_{c}") for c in ("set_key", "group", "size", "place")])
    return (
        left.join(right, ["member", "smaller"])
        .where("left_group != group AND IF(smaller, left_size <= size, left_size >= size)")
        .where(f"100 * least(left_size, size) >= {LEAST_PERCENT} * greatest(left_size, size)")
        .where(f"{100 + LEAST_PERCENT} * (1 + least(left_size - left_place, size - place)) >= {LEAST_PERCENT} * (left_size + size)")
        .select(F.least("left_set_key", "set_key").alias("left"), F.greatest("left_set_key", "set_key").alias("right"))
        .distinct()
    )


def confirmed_links(documents: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough, as smallest document ids ``a``, ``b``."""
    columns = nodes.select("set_key", "signature", "n_shingles", "doc_id")
    left = columns.toDF("left", "left_signature", "left_size", "a")
    right = columns.toDF("right", "right_signature", "right_size", "b")
    alike = (
        pairs.join(left, "left")
        .join(right, "right")
        .where(f"100 * least(left_size, right_size) >= {LEAST_PERCENT} * greatest(left_size, right_size)")
        .select("left", "right", "a", "b", "left_signature", "right_signature")
        .mapInArrow(_alike_batches, f"left binary, right binary, a {_type_of(nodes)}, b {_type_of(nodes)}")
        .checkpoint()
    )
    sets = member_sets(documents, alike.select(F.explode(F.array("a", "b")).alias("doc_id"))).checkpoint()
    common = F.size(F.array_intersect("left_set", "right_set"))
    return (
        alike.join(sets.toDF("left", "left_set"), "left")
        .join(sets.toDF("right", "right_set"), "right")
        .where(100 * common >= LEAST_PERCENT * (F.size("left_set") + F.size("right_set") - common))
        .select("a", "b")
    )


def _type_of(rows: DataFrame) -> str:
    return rows.schema["doc_id"].dataType.simpleString()


def _components_of_sets(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``set_key``, ``doc_id`` and ``component`` of every node."""
    return (
        nodes.select("set_key", "doc_id")
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("set_key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    ``component_id`` is the smallest id in the row's group; the document of
    that id is the one to keep.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    kind = _type_of(documents)
    sketches = (
        documents.select("doc_id", "text")
        .mapInArrow(_sketch_batches, f"doc_id {kind}, n_shingles long, set_key binary, signature binary")
        .checkpoint()
    )
    nodes = (
        sketches.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    close = forest(nodes)
    groups = connected_components(confirmed_links(documents, nodes, candidate_pairs(close)))
    pairs = crowded_pairs(documents, close, _components_of_sets(nodes, groups))
    groups = connected_components(confirmed_links(documents, nodes, pairs).union(groups))
    # Equal sets and repeated ids are links too.
    of_sets = _components_of_sets(nodes, groups).drop("doc_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_key")
        .join(of_sets, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, that stand for their group.

    Rows that repeat an id and its text count as one and stay together.
    """
    dropped = group_near_duplicates(documents).where("NOT kept").select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti")
