"""Balanced sharding that co-locates linked documents (Ugander and Backstrom, 2013).

Uses balanced label propagation. Linked documents start in random shards. Each round proposes moving
them to the shard that holds most of their neighbours, and accepts the highest-gain moves within the
shard quotas. Unlinked documents are assigned last to even out the shard sizes. Everything runs as
joins, aggregations and windows; only one total per shard is ever collected to the driver.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.numbers import number_array
from veleta.llm.corpus import text_or_empty
from veleta.operators.ordering import with_running_totals
from veleta.operators.skew import lookup_join
from veleta.session import materialize

N_SHARDS = 16
CAPACITY_SLACK = 0.01
MAX_ROUNDS = 20

# Unassigned documents are placed by size class, largest first. Thresholds are multiples of the mean.
_SIZE_CLASS_THRESHOLDS = (1.0, 0.3)


def text_size() -> Column:
    """Return a document's size: the UTF-8 byte length of its text plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def build_group_links(docs: DataFrame, group_key: Column) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same non-null ``group_key``."""
    members = docs.select("doc_id", group_key.alias("group")).dropna()
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("count")
    )
    hubs = materialize(groups.filter(F.col("count") > 1))
    linked = lookup_join(members, hubs.drop("count"), ["group"], sizes=hubs)
    return linked.filter(F.col("doc_id") != F.col("hub")).select("doc_id", "hub")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = N_SHARDS,
    slack: float = CAPACITY_SLACK,
    max_rounds: int = MAX_ROUNDS,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the gapless position in the shard by ``doc_id``.

    ``docs`` has ``doc_id`` and ``size``; its other columns are passed through, so keep it narrow.
    ``links`` has two id columns, and links with a null or unknown endpoint are ignored. Linked
    documents fill a shard to at most ``1 + slack`` times the mean shard size, and larger groups are
    split. Iteration stops when no move is accepted, or after ``max_rounds``.

    Every row gets a unique slot, even with a duplicate or null id. A null size counts as 0.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.zeroifnull("size").cast("long").alias("size")
    rows = docs.drop("shard", "slot").select("doc_id", size, F.struct("*").alias("row"))
    rows = materialize(rows.withColumn("row_id", F.monotonically_increasing_id()))
    total_size, mean_size = rows.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.avg("size"))
    ).first()
    capacity = total_size * (1 + slack) / n_shards

    edges = _build_symmetric_edges(links)
    nodes = rows.select("doc_id", "size").join(
        edges.select("doc_id").distinct(), "doc_id"
    )
    initial_shard = (
        F.pmod(F.xxhash64("doc_id"), F.lit(n_shards)).cast("int").alias("shard")
    )
    nodes = materialize(
        nodes.groupBy("doc_id", initial_shard).agg(F.sum("size").alias("size"))
    )
    loads = _compute_shard_loads(nodes, n_shards)
    for round_index in range(max_rounds):
        moves = _apply_move_quotas(
            materialize(_propose_moves(nodes, edges, loads, round_index)),
            loads,
            capacity,
        )
        if moves.isEmpty():
            break
        with_targets = nodes.join(moves.select("doc_id", "target"), "doc_id", "left")
        nodes = materialize(
            with_targets.withColumn("shard", F.coalesce("target", "shard")).drop(
                "target"
            )
        )
        loads = _compute_shard_loads(nodes, n_shards)
    if max(loads) > capacity:
        nodes = materialize(_enforce_capacity(nodes, edges, capacity))
        loads = _compute_shard_loads(nodes, n_shards)

    with_shards = lookup_join(rows, nodes.drop("size"), ["doc_id"])
    newly_assigned = _place_unassigned_rows(
        with_shards.filter(F.isnull("shard")), loads, mean_size
    )
    all_rows = (
        with_shards.filter(F.isnotnull("shard"))
        .unionByName(newly_assigned)
        .withColumn("n", F.lit(1))
    )
    numbered = with_running_totals(all_rows, ["shard"], ["doc_id", "row_id"], ["n"])
    return numbered.select("row.*", "shard", F.col("n_before").alias("slot"))


def write_shards(
    docs: DataFrame, links: DataFrame, path: str, n_shards: int = N_SHARDS
) -> None:
    """Write full documents with their ``slot`` as Parquet, under ``<path>/shard=<number>``.

    Only ids and sizes go through ``assign_shards``. Each shard is written by many tasks, and reading
    its files in name order gives slot order. ``path`` must not exist yet. Every row is written,
    regardless of its id or text; existing ``shard`` and ``slot`` columns are replaced.
    """
    rows = docs.drop("shard", "slot").select(
        text_size().alias("size"), F.struct("*").alias("doc")
    )
    rows = materialize(rows.withColumn("number", F.monotonically_increasing_id()))
    sizes = rows.select("doc.doc_id", "size", "number")
    assignments = materialize(assign_shards(sizes, links, n_shards))
    sharded_docs = rows.join(assignments, "number").select("doc.*", "shard", "slot")
    ordered = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shard_summary(assignments: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_rows``, ``size``, ``n_links_kept`` and ``n_links_cut`` for each shard.

    ``assignments`` is the output of ``assign_shards``. Links are deduplicated, and a cut link counts
    for both of its shards. An id with rows in several shards is attributed to the lowest one.
    """
    nodes = materialize(
        assignments.groupBy("doc_id").agg(F.min("shard").alias("shard"))
    )
    link_counts = (
        _with_neighbour_votes(nodes, _build_symmetric_edges(links))
        .groupBy("shard")
        .agg(
            F.floor(F.sum(_current_shard_votes()) / 2).alias("n_links_kept"),
            F.sum(_degree() - _current_shard_votes()).alias("n_links_cut"),
        )
    )
    sizes = assignments.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("size")
    )
    return sizes.join(link_counts, "shard", "left").fillna(0)


def _build_symmetric_edges(links: DataFrame) -> DataFrame:
    """Return each distinct link in both directions, excluding self-loops."""
    src, dst = (F.col(name) for name in links.columns)
    bidirectional = F.inline(
        F.array(*(_edge_struct(*pair) for pair in [(src, dst), (dst, src)]))
    )
    return materialize(links.filter(src != dst).select(bidirectional).distinct())


def _edge_struct(source: Column, target: Column) -> Column:
    return F.struct(source.alias("doc_id"), target.alias("neighbour"))


def _compute_shard_loads(
    df: DataFrame, n_shards: int, shard_col: Column | str = "shard"
) -> list[int]:
    totals = dict(df.groupBy(shard_col).agg(F.sum("size")).coalesce(1).collect())
    return [totals.get(index, 0) for index in range(n_shards)]


def _join_neighbour_values(
    edges: DataFrame, nodes: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Return edges whose neighbour is in ``nodes``, with its ``value_col`` as ``output_col``."""
    neighbour_values = nodes.select(
        F.col("doc_id").alias("neighbour"), F.col(value_col).alias(output_col)
    )
    return lookup_join(edges, neighbour_values, ["neighbour"]).filter(
        F.isnotnull(output_col)
    )


def _with_neighbour_votes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``votes``, a map from shard to neighbour count that omits shards with no neighbours."""
    votes = (
        _join_neighbour_values(edges, nodes, "shard", "target")
        .groupBy("doc_id", "target")
        .count()
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("target", "count"))).alias(
                "votes"
            )
        )
    )
    return nodes.join(votes, "doc_id")


def _current_shard_votes() -> Column:
    return F.zeroifnull(F.try_element_at("votes", F.col("shard")))


def _degree() -> Column:
    return F.aggregate(
        F.map_values("votes"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, loads: list[int], round_index: int
) -> DataFrame:
    """Return the moves that reduce the edge cut, except those outranked by a neighbour's move.

    Two neighbours never move in the same round, which prevents oscillation and keeps every computed
    gain accurate. Priority goes to the higher gain, then the higher degree, then the fuller shard.
    """
    load_by_shard = number_array(loads, "bigint")
    tiebreaker = F.xxhash64("doc_id", F.lit(round_index))

    def score_target(vote: Column) -> Column:
        return F.struct(
            vote["value"].alias("n"),
            -load_by_shard[vote["key"]],
            vote["key"].alias("target"),
        )

    best = F.array_max(F.transform(F.map_entries("votes"), score_target))
    gain = best["n"] - _current_shard_votes()
    candidates = materialize(
        _with_neighbour_votes(nodes, edges)
        .filter(gain > 0)
        .select(
            *nodes.columns,
            best["target"].alias("target"),
            F.array(
                -gain, -_degree(), -load_by_shard[F.col("shard")], tiebreaker
            ).alias("rank"),
        )
    )
    neighbour_ranks = _join_neighbour_values(
        edges, candidates, "rank", "rival"
    ).groupBy("doc_id")
    joined = candidates.join(
        neighbour_ranks.agg(F.min("rival").alias("rival")), "doc_id", "left"
    )
    return joined.filter(F.isnull("rival") | (F.col("rank") < F.col("rival"))).drop(
        "rival"
    )


def _apply_move_quotas(
    moves: DataFrame, loads: list[int], capacity: float
) -> DataFrame:
    """Return the moves within quota: pairwise swaps first, then each target's free capacity."""
    headroom = [max(capacity - load, 0) for load in loads]
    if all(
        inflow <= free
        for inflow, free in zip(
            _compute_shard_loads(moves, len(loads), "target"), headroom
        )
    ):
        return moves
    reverse_flow = (
        moves.groupBy("target", "shard")
        .agg(F.sum("size"))
        .toDF("shard", "target", "back")
    )
    ranked = with_running_totals(moves, ["shard", "target"], ["rank"], ["size"])
    ranked = lookup_join(ranked, materialize(reverse_flow), ["shard", "target"])
    cumulative_size = F.col("size_before") + F.col("size")
    is_swap = cumulative_size <= F.zeroifnull("back")
    remaining = ranked.filter(~is_swap).select(moves.columns)
    accepted = with_running_totals(remaining, ["target"], ["rank"], ["size"]).filter(
        cumulative_size <= number_array(headroom, "double")[F.col("target")]
    )
    return materialize(ranked.filter(is_swap).drop("back").unionByName(accepted))


def _enforce_capacity(nodes: DataFrame, edges: DataFrame, capacity: float) -> DataFrame:
    """Evict the documents with the fewest same-shard neighbours from shards over capacity."""
    ranked = _with_neighbour_votes(nodes, edges).select(
        *nodes.columns, (-_current_shard_votes()).alias("rank")
    )
    with_totals = with_running_totals(ranked, ["shard"], ["rank", "doc_id"], ["size"])
    return with_totals.filter(F.col("size_before") + F.col("size") <= capacity).select(
        nodes.columns
    )


def _place_unassigned_rows(
    unassigned: DataFrame, loads: list[int], mean_size: float
) -> DataFrame:
    """Order unassigned rows by hash and split them by cumulative size to balance the shard loads.

    Each class of smaller rows corrects the imbalance left by the larger ones.
    """
    size_class = sum(
        (F.col("size") < threshold * mean_size).cast("int")
        for threshold in _SIZE_CLASS_THRESHOLDS
    )
    classified = unassigned.withColumns(
        {"class": size_class, "draw": F.xxhash64("doc_id")}
    )
    with_totals = materialize(
        with_running_totals(classified, ["class"], ["draw", "row_id"], ["size"])
    )
    midpoint = F.col("size_before") + F.col("size") / 2
    shard = F.lit(None).cast("int")
    for index, class_total in enumerate(
        _compute_shard_loads(with_totals, len(_SIZE_CLASS_THRESHOLDS) + 1, "class")
    ):
        bounds = number_array(
            list(accumulate(_allocate_to_least_loaded(loads, class_total)))[:-1],
            "double",
        )
        in_class, target = F.col("class") == index, F.size(
            F.filter(bounds, lambda bound: bound <= midpoint)
        )
        loads = [
            a + b
            for a, b in zip(
                loads,
                _compute_shard_loads(with_totals.filter(in_class), len(loads), target),
            )
        ]
        shard = F.when(in_class, target).otherwise(shard)
    return with_totals.withColumn("shard", shard).select(unassigned.columns)


def _allocate_to_least_loaded(loads: list[int], amount: int) -> list[float]:
    """Return each shard's share of ``amount``, filling the least loaded first (water-filling)."""
    prefix_sums = enumerate(accumulate(sorted(loads)), start=1)
    target_load = min(
        (amount + prefix_sum) / n_shards for n_shards, prefix_sum in prefix_sums
    )
    return [max(target_load - load, 0.0) for load in loads]
