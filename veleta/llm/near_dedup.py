"""Near-duplicate detection with a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

Each document is represented by its set of five-word shingles and a signature of 128 MinHash values.
Each node of a random tree samples ``1 / similarity`` signature positions on average and, for each
position, routes a document to the child keyed by its MinHash value. Similar documents therefore
tend to share nodes. Small nodes are compared exhaustively, first on signatures and then on the full
sets. Independent trees are added until a pair at the threshold is found with probability ``recall``.

Identical sets are deduplicated before building the trees. To avoid skew, an oversized node is never
processed in one task: it is split into random chunks, which is enough to connect a large cluster of
near duplicates. The few documents nearest to that cluster are then compared with each of its chunks.
If more documents remain outside the cluster, the node branches again, after pruning the cluster
members that cannot match them by the triangle inequality.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    generate_odd_multipliers,
    runs,
    shingles,
    slice_batches,
    rebatch_by_key,
    split_words,
    get_text_bytes,
)
from veleta.llm.components import connected_components
from veleta.llm.corpus import has_duplicate_ids, filter_by_doc_ids, select_utf8_texts
from veleta.operators.skew import lookup_join
from veleta.session import materialize

N_MINHASHES = 128
# Depth assumed for the initial tree count. More trees are added if the actual depth exceeds it.
_PLANNED_DEPTH = 4
# A document adds one unit of load to a node per this many shingles.
_SHINGLES_PER_LOAD = 2048
# Compute signatures on slices small enough to fit in a CPU core's cache.
_SKETCH_SLICE_BYTES = 2**19
# Quantize Jaccard distances (rounding down) to this many steps to limit distinct values per node.
_DISTANCE_STEPS = 256


@dataclass(frozen=True)
class ChosenPathConfig:
    """Join settings, including the similarity threshold, target recall at it, and leaf size."""

    similarity: float = 0.75
    shingle_words: int = 5
    recall: float = 0.9999
    leaf_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.similarity <= 1 and 0 < self.recall < 1):
            raise ValueError("Need 0 < similarity <= 1 and 0 < recall < 1")
        if self.leaf_size < 8 or self.shingle_words < 1:
            raise ValueError("Need leaf_size >= 8 and shingle_words >= 1")

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of 0 to ``N_MINHASHES`` matches for a pair at the threshold."""
        p, n = self.similarity, N_MINHASHES
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    def min_equal_tokens(self) -> int:
        """Return the minimum number of matching MinHash values for a pair to be verified.

        This cutoff uses a tenth of the false-negative budget, ``1 - recall``.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def trees_needed(self, depth: int) -> int:
        """Return the number of trees of this depth needed to reach ``recall`` at the threshold."""
        match_rate = np.arange(N_MINHASHES + 1) / N_MINHASHES
        frac_fan_out, int_fan_out = math.modf(1 / self.similarity)
        p_collision = np.ones(N_MINHASHES + 1)
        for _ in range(depth):
            p_child = match_rate * p_collision
            p_collision = 1 - (1 - p_child) ** int_fan_out * (
                1 - frac_fan_out * p_child
            )
        p_collision[: self.min_equal_tokens()] = 0
        pmf = self._agreement_odds()
        if pmf[p_collision == 0].sum() >= 1 - self.recall:
            raise ValueError("This recall cannot be reached at so low a similarity")
        return next(
            n for n in count(1) if pmf @ (1 - p_collision) ** n <= 1 - self.recall
        )


def find_near_duplicate_groups(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least
    ``join.similarity``. ``component_id`` is the smallest id in the connected component, and the
    document with that id is kept. Words are split on ASCII whitespace, with A to Z lower-cased. A
    text shorter than one shingle counts as a single shingle; a null or blank text has no shingles
    and no edges.

    Rows that share an id are treated as one document with the edges of all its texts. A row with a
    null id never matches: its ``component_id`` is null and it is kept.
    """
    sketches, components = _find_components(docs, join)
    component_id = F.coalesce("component_id", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"), components, ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, join: ChosenPathConfig = ChosenPathConfig()
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` marks as kept, with all their columns.

    Rows with the same non-null id and text are also deduplicated.
    """
    _, components = _find_components(docs, join)
    retained = filter_by_doc_ids(docs, components, "left_anti")
    if not has_duplicate_ids(docs):
        return retained
    keyed = retained.select(
        "doc_id", F.xxhash64("text").alias("variant"), F.struct("*").alias("row")
    )
    deduplicated = keyed.filter(F.isnotnull("doc_id")).dropDuplicates(
        ["doc_id", "variant"]
    )
    return deduplicated.unionByName(keyed.filter(F.isnull("doc_id"))).select("row.*")


def _find_components(
    docs: DataFrame, join: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch of every row and the ``component_id`` of each document to drop."""
    texts = select_utf8_texts(docs)
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, join=join),
            "doc_id long, n_shingles long, digest binary, tokens binary, brief binary",
        )
    )
    eligible = sketches.filter(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
    load = F.least(
        F.ceil(F.max("n_shingles") / _SHINGLES_PER_LOAD), F.lit(join.leaf_size // 8)
    )
    sets = materialize(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("count"),
            load.alias("load"),
            F.first("tokens").alias("tokens"),
            F.first("brief").alias("brief"),
        )
    )
    duplicate_sets = materialize(
        sets.filter(F.col("count") > 1).select("digest", "doc_id", "count")
    )
    canonical_ids = duplicate_sets.select(
        "digest", F.col("doc_id").alias("component_id")
    )
    exact_matches = lookup_join(
        eligible.select("doc_id", "digest"),
        canonical_ids,
        ["digest"],
        sizes=duplicate_sets,
    )

    components = exact_matches.drop("digest")
    n_trees = 0
    depth = _PLANNED_DEPTH
    while n_trees < (n_required := join.trees_needed(depth)):
        root_id = F.explode(F.sequence(F.lit(n_trees), F.lit(n_required - 1))).alias(
            "node"
        )
        roots = sets.select(root_id, "doc_id", "load", "tokens")
        components, actual_depth = _expand_trees(roots, components, sets, texts, join)
        n_trees = n_required
        depth = max(depth, actual_depth)
    return sketches, components


def _expand_trees(
    nodes: DataFrame,
    components: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    join: ChosenPathConfig,
) -> tuple[DataFrame, int]:
    """Expand ``nodes`` level by level, returning the updated ``components`` and the depth reached."""
    pending_leaves = None
    for depth in count(1):
        children = _branch(nodes, join)
        node_loads = children.groupBy("node").agg(F.sum("load").alias("count"))
        oversized = materialize(node_loads.filter(F.col("count") > join.leaf_size))
        members = lookup_join(children, oversized, ["node"], sizes=oversized)
        leaves = members.select("node", _chunk_id(join).alias("chunk"), "doc_id")
        leaves = (
            leaves if pending_leaves is None else leaves.unionByName(pending_leaves)
        )
        components = connected_components(
            components.union(_links(leaves, sets, texts, join))
        )
        if not oversized.count():
            return components, depth

        unresolved = _find_unresolved_members(
            members.filter(F.isnotnull("count")), components
        )
        if not unresolved.count():
            return components, depth
        pending_leaves, nodes = _resolve_groups(
            _with_pivot_distances(unresolved, texts, join), join
        )
        signatures = filter_by_doc_ids(sets, nodes).select("doc_id", "tokens")
        nodes = materialize(nodes.join(signatures, "doc_id"))


def _branch(nodes: DataFrame, join: ChosenPathConfig) -> DataFrame:
    """Route each node member to the child nodes keyed by its sampled MinHash values."""
    fan_out = 1 / join.similarity
    slot = F.explode(F.array(*map(F.lit, range(math.ceil(fan_out))))).alias("slot")
    slot_hash = F.xxhash64("node", "slot", F.lit(join.seed))
    is_sampled = F.col("slot") + F.shiftrightunsigned(slot_hash, 32) / 2**32 < fan_out
    minhash = F.substring(
        "tokens", (4 * F.pmod(slot_hash, F.lit(N_MINHASHES)) + 1).cast("int"), 4
    )
    child_id = F.xxhash64(slot_hash, minhash).alias("node")
    return nodes.select("*", slot).filter(is_sampled).select(child_id, "doc_id", "load")


def _n_chunks(join: ChosenPathConfig) -> Column:
    return F.ceil(F.coalesce("count", F.lit(1)) / join.leaf_size)


def _chunk_id(join: ChosenPathConfig) -> Column:
    return F.pmod(F.xxhash64("node", "doc_id"), _n_chunks(join))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of oversized nodes that span more than one component.

    ``inside`` flags members of the node's main group, the component with the highest load.
    ``group_load`` is that load, and ``pivot`` is a group member chosen by hash, so that nodes with
    the same main group usually share a pivot.
    """
    labelled = materialize(
        members.join(components, "doc_id", "left").withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )
    )
    component_loads = labelled.groupBy("node", "component_id").agg(
        F.sum("load").alias("load"),
        F.min_by("doc_id", F.xxhash64("doc_id")).alias("pivot"),
    )
    main_group = F.max(F.struct("load", "component_id", "pivot")).alias("main")
    with_main_group = lookup_join(
        labelled, materialize(component_loads.groupBy("node").agg(main_group)), ["node"]
    )
    return materialize(
        with_main_group.filter(F.col("count") > F.col("main.load")).select(
            "node",
            "doc_id",
            "load",
            "main.pivot",
            F.col("main.load").alias("group_load"),
            (F.col("component_id") == F.col("main.component_id")).alias("inside"),
        )
    )


def _with_pivot_distances(
    members: DataFrame, texts: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Add each member's quantized Jaccard ``distance`` to its node's pivot, using the full sets.

    For an id with several texts, use the maximum distance inside the main group and the minimum
    outside it. If the group is too small to justify fetching texts, all distances are set to 0,
    which disables pruning.
    """
    large_groups = members.filter(F.col("group_load") > join.leaf_size // 2)
    if large_groups.isEmpty():
        return members.withColumn("distance", F.lit(0))
    pairs = materialize(
        large_groups.groupBy("pivot", "doc_id").agg(F.max("load").alias("load"))
    )
    pivot_loads = pairs.groupBy("pivot").agg(F.sum("load").alias("count"))
    cells = lookup_join(pairs, pivot_loads, ["pivot"], sizes=pivot_loads).select(
        F.xxhash64("pivot", F.pmod(F.xxhash64("doc_id"), _n_chunks(join))).alias(
            "cell"
        ),
        "pivot",
        F.explode(F.array("pivot", "doc_id")).alias("doc_id"),
    )
    distances = (
        lookup_join(
            cells.distinct(), filter_by_doc_ids(texts, pairs).distinct(), ["doc_id"]
        )
        .repartition("cell")
        .sortWithinPartitions("cell", F.col("doc_id") != F.col("pivot"), "utf8")
        .mapInArrow(
            partial(_compute_pivot_distances, join=join),
            "pivot long, doc_id long, steps long",
        )
        .groupBy("pivot", "doc_id")
        .agg(F.min("steps").alias("least"), F.max("steps").alias("most"))
    )
    distance = F.when(F.col("inside"), F.col("most")).otherwise(F.col("least"))
    with_distances = large_groups.join(distances, ["pivot", "doc_id"]).select(
        *members.columns, distance.alias("distance")
    )
    small_groups = members.filter(F.col("group_load") <= join.leaf_size // 2)
    return materialize(
        with_distances.unionByName(small_groups.withColumn("distance", F.lit(0)))
    )


def _resolve_groups(
    members: DataFrame, join: ChosenPathConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves that resolve each node's main group, and the members that branch again.

    ``horizon`` is a cutoff on pivot distance. The out-of-group documents below it fill at most half
    a leaf, so they can be replicated to every chunk of the group. By the triangle inequality, the
    pivot distances of a matching pair differ by at most ``1 - similarity``, so a group member only
    branches again with the out-of-group documents if its distance plus that margin reaches the
    cutoff. A node with few out-of-group documents has no cutoff and stops branching; those documents
    are all compared with each other in its first chunk.
    """
    in_group = F.col("inside")
    distance = F.col("distance")
    max_near_load = join.leaf_size // 2
    margin = math.ceil(_DISTANCE_STEPS * (1 - join.similarity))
    histogram = members.groupBy("node", "inside", "distance").agg(
        F.sum("load").alias("load")
    )
    cumulative_load = F.sum(F.when(~in_group, F.col("load"))).over(
        Window.partitionBy("node").orderBy("distance")
    )
    node_stats = (
        histogram.withColumn("so_far", cumulative_load)
        .groupBy("node")
        .agg(
            F.max(F.when(in_group, distance)).alias("radius"),
            F.min(F.when(~in_group, distance)).alias("nearest"),
            F.min(F.when(F.col("so_far") > max_near_load, distance)).alias("horizon"),
            F.max(F.when(F.col("so_far") <= max_near_load, F.col("so_far"))).alias(
                "near_load"
            ),
        )
    )
    with_stats = materialize(lookup_join(members, materialize(node_stats), ["node"]))

    max_distance = F.when(in_group, distance + margin).otherwise(distance)
    below_cutoff = F.isnull("horizon") | (max_distance < F.col("horizon"))
    chunk_ids = (
        F.when(in_group, F.array(_chunk_id(join)))
        .when(
            distance <= F.col("radius") + margin,
            F.sequence(F.lit(0), _n_chunks(join) - 1),
        )
        .otherwise(F.array(F.lit(0)))
    )
    leaves = (
        with_stats.filter(below_cutoff & (max_distance >= F.col("nearest")))
        .withColumn("count", F.col("group_load") + F.col("near_load"))
        .select("node", F.explode(chunk_ids).alias("chunk"), "doc_id")
    )
    remaining = with_stats.filter(F.isnotnull("horizon") & ~(in_group & below_cutoff))
    return leaves, remaining.select("node", "doc_id", "load")


def _links(
    leaves: DataFrame, sets: DataFrame, texts: DataFrame, join: ChosenPathConfig
) -> DataFrame:
    """Return edges that span the connected components within each leaf, without listing all pairs.

    MinHash signatures first split each leaf into cells of candidate matches, so that only the
    candidates' texts are fetched for verification.
    """
    members = (
        leaves.groupBy("node", "chunk")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .filter(F.size("ids") > 1)
        .select(
            F.xxhash64("ids", "chunk").alias("leaf"),
            "chunk",
            F.explode("ids").alias("doc_id"),
        )
        .join(sets.select("doc_id", "brief"), "doc_id")
        .distinct()
    )
    candidates = (
        members.repartition("leaf")
        .sortWithinPartitions("leaf")
        .mapInArrow(
            partial(_screen_candidates, join=join), "chunk long, ids array<long>"
        )
    )
    # Small cells largely overlap across trees; merge them so their texts are shuffled only once.
    is_small = F.size("ids") <= join.leaf_size // 16
    cell_id = F.when(is_small, F.xxhash64(F.array_min("ids"), "chunk")).otherwise(
        F.xxhash64("ids")
    )
    cells = candidates.select(cell_id.alias("cell"), F.explode("ids").alias("doc_id"))
    cells = materialize(cells.distinct())
    return (
        cells.join(filter_by_doc_ids(texts, cells).distinct(), "doc_id")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(
            partial(_verify_candidates, join=join), "doc_id long, component_id long"
        )
    )


def _build_shingle_sets(utf8: pa.Array, join: ChosenPathConfig) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    hashes = shingles(
        split_words(get_text_bytes(utf8)).hashes,
        join.shingle_words,
        whole_if_short=True,
    )
    for row in range(len(utf8)):
        hashes.row(row).sort()
    is_first = np.ones(len(hashes.values) + 1, bool)
    is_first[1:-1] = hashes.values[1:] != hashes.values[:-1]
    is_first[hashes.bounds] = True
    return RaggedArray(
        hashes.values[is_first[:-1]], sizes_to_bounds(is_first[:-1])[hashes.bounds]
    )


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], join: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size, 128-bit digest and MinHash signature (``tokens``).

    ``brief`` is a compact signature holding the low byte of each MinHash value.
    """
    multipliers = generate_odd_multipliers(N_MINHASHES, join.seed)
    for batch in slice_batches(batches, max_bytes=_SKETCH_SLICE_BYTES):
        sets = _build_shingle_sets(batch["utf8"], join)
        hashes32, non_empty = sets.values.astype(np.uint32), np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        signatures = np.zeros((len(batch), N_MINHASHES), "<u4")
        signatures[non_empty] = np.transpose(
            [np.minimum.reduceat(hashes32 * m, starts) for m in multipliers]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "digest": [
                    sha256(sets.row(row)).digest()[:16] for row in range(len(batch))
                ],
                "tokens": [row.tobytes() for row in signatures],
                "brief": [row.tobytes() for row in signatures.astype(np.uint8)],
            }
        )


def _iter_local_components(
    size: int, is_match: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield the non-singleton connected components of ``size`` items by breadth-first search.

    Items already known to be connected are not compared.
    """
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in component:
            matched = is_match(member, unvisited)
            component.extend(unvisited[matched].tolist())
            unvisited = unvisited[~matched]
            if not len(unvisited):
                break
        if len(component) > 1:
            yield component


def _screen_candidates(
    batches: Iterable[pa.RecordBatch], join: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    min_matches = join.min_equal_tokens()

    def is_candidate(
        signatures: np.ndarray, index: int, other_indices: np.ndarray
    ) -> np.ndarray:
        matches = signatures.take(other_indices, axis=0) == signatures[index]
        return matches.view(np.uint8).sum(axis=1, dtype=np.uint8) >= min_matches

    for batch in rebatch_by_key(batches, "leaf"):
        ids, chunks = batch["doc_id"].to_numpy(), batch["chunk"].to_numpy()
        signatures = get_text_bytes(batch["brief"]).values.reshape(-1, N_MINHASHES)
        cells = [
            (chunks[start], np.sort(ids[start:][group]))
            for start, size in zip(*runs(batch["leaf"].to_numpy()))
            for group in _iter_local_components(
                size, partial(is_candidate, signatures[start : start + size])
            )
        ]
        if cells:
            yield pa.record_batch(list(map(list, zip(*cells))), names=["chunk", "ids"])


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], join: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        ids, groups = batch["doc_id"].to_numpy(), []
        for start, size in zip(*runs(batch["cell"].to_numpy())):
            sets = _build_shingle_sets(batch["utf8"].slice(start, size), join)
            groups += [
                ids[start:][g]
                for g in _iter_local_components(
                    size, _make_jaccard_predicate(sets, join.similarity)
                )
            ]
        if groups:
            component_ids = np.repeat(
                [group.min() for group in groups], [len(group) for group in groups]
            )
            yield pa.record_batch(
                {"doc_id": np.concatenate(groups), "component_id": component_ids}
            )


def _compute_pivot_distances(
    batches: Iterable[pa.RecordBatch], join: ChosenPathConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's Jaccard distance to the first text in its cell, quantized to ``steps``."""
    for batch in rebatch_by_key(batches, "cell"):
        for start, size in zip(*runs(batch["cell"].to_numpy())):
            cell = batch.slice(start, size)
            sets = _build_shingle_sets(cell["utf8"], join)
            intersection = np.diff(
                sizes_to_bounds(np.isin(sets.values, sets.row(0)))[sets.bounds]
            )
            union = sets.sizes + sets.sizes[0] - intersection
            steps = _DISTANCE_STEPS * (union - intersection) // np.maximum(union, 1)
            yield cell.select(["pivot", "doc_id"]).append_column(
                "steps", pa.array(steps)
            )


def _make_jaccard_predicate(
    sets: RaggedArray, similarity: float
) -> Callable[[int, np.ndarray], np.ndarray]:
    """Build a Jaccard threshold predicate using bitsets of the shingles shared by two or more sets."""
    sizes = sets.sizes
    threshold = Fraction(similarity).limit_denominator(10**6)
    order = np.argsort(sets.values, kind="stable")
    _, doc_freqs = runs(sets.values[order])
    rows = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs), dtype=np.uint64), doc_freqs)
    bitsets = np.zeros((len(sizes), len(doc_freqs) // 64 + 1), np.uint64)
    flat_indices = rows * bitsets.shape[1] + (columns // 64).view(np.int64)
    np.add.at(bitsets.ravel(), flat_indices, np.uint64(1) << columns % 64)

    def is_similar(index: int, other_indices: np.ndarray) -> np.ndarray:
        intersection = np.bitwise_count(
            bitsets.take(other_indices, axis=0) & bitsets[index]
        ).sum(axis=1, dtype=np.int64)
        union = sizes[other_indices] + sizes[index] - intersection
        return intersection * threshold.denominator >= union * threshold.numerator

    return is_similar
