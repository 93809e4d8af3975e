"""Near-duplicate detection with bottom-k sketches from a single hash function.

1. Sketch each text as its k smallest shingle hashes. Rows with equal shingle sets become one node.
2. Index only each node's rarest values (prefix filtering), which keeps common phrases out of the
   posting lists. Similar nodes share most of their sketches, so they share one of these values.
3. Group posting lists with the same minimum node into a neighbourhood and send its texts to one
   task. The task filters candidate pairs using the sketch of their union, then verifies them with
   exact Jaccard similarity.
4. Emit at most one edge per text from each task, and merge the edges into connected components.

Large neighbourhoods are split into blocks that share a few members, so a cluster of near-duplicates
is merged at linear cost. Only members outside the neighbourhood's largest component are then
compared with all other blocks. Posting lists are never truncated, so false negatives come only
from sketch estimation error, at the rate ``miss_rate``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamtally.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_one_per_key,
    row_key,
    select_texts,
    deduplicate_by_key,
)
from streamtally.llm.shuffles import salted_join, materialize_and_clean_shuffles
from streamtally.llm.similarity import Similarity
from streamtally.llm.tasks import (
    Batches,
    map_batches,
    rebatch_by_size,
    rebatch_by_key,
    with_columns,
)
from streamtally.operators.graphs import find_connected_components
from streamtally.operators.totals import with_group_totals
from streamtally.workspace import scratch_folder

# Posting lists up to this size are pre-filtered to drop members with no possible match.
_SHORT_POSTING_LIST_SIZE = 16
# Neighbourhoods use up to _FEW_BLOCKS small blocks; beyond that, blocks grow to the limits below.
_SMALL_BLOCK, _FEW_BLOCKS = 128, 16
_MAX_BLOCK_TEXTS = 1024
_MAX_BLOCK_SHINGLES = 1_000_000
_COMMON_MEMBERS = 8


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each input row.

    ``component_id`` is the minimum id in the row's connected component, and is null only if all
    its ids are null. ``kept`` flags the row with that id and any exact copies of it. Rows that
    share an id are compared like any others. Other columns are ignored, and empty input produces
    empty output.
    """
    return _find_duplicate_components(docs, similarity).drop(*ROW_KEY)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return exactly one row per component, the one with the minimum id, with all its columns."""
    return select_one_per_key(
        docs, row_key(), _find_duplicate_components(docs, similarity).where("kept")
    )


def _find_duplicate_components(docs: DataFrame, similarity: Similarity) -> DataFrame:
    texts = select_texts(docs).withColumns(row_key())
    row_id = F.struct(*ROW_KEY, "doc_id")
    with scratch_folder(docs.sparkSession, "near-copies") as folder:
        sketches = materialize_and_clean_shuffles(
            _compute_sketches(texts, similarity), f"{folder}/rows"
        )
        distinct_sets = (
            sketches.where(F.col("size") > 0)
            .groupBy("set_digest", "size")
            .agg(
                F.min(row_id).alias("first"),
                F.count("*").alias("count"),
                F.first("sketch").alias("sketch"),
            )
        )
        nodes = materialize_and_clean_shuffles(
            distinct_sets.withColumn("node", F.monotonically_increasing_id()),
            f"{folder}/nodes",
        )
        neighbours = _find_candidate_neighbours(
            _build_inverted_index(nodes, similarity, folder), similarity
        )
        neighbours = materialize_and_clean_shuffles(neighbours, f"{folder}/neighbours")
        profiles = materialize_and_clean_shuffles(
            _get_candidate_texts(nodes, neighbours, texts), f"{folder}/profiles"
        )
        labels = _cluster_candidates(neighbours, profiles, similarity, folder)

        members = nodes.join(labels, "node", "left").select(
            "set_digest",
            F.col("first").alias("leader"),
            F.coalesce("component", "node").alias("component"),
        )
        representatives = with_group_totals(
            members, ["component"], ["set_digest"], {"leader": F.min}
        )
        labelled_docs = salted_join(
            sketches.drop("sketch"),
            representatives,
            ["set_digest"],
            ROW_KEY,
            nodes,
            "left",
        )
        representative = F.coalesce("leader", row_id)
        return materialize_and_clean_shuffles(
            labelled_docs.select(
                *ROW_KEY,
                "doc_id",
                F.col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                (representative == row_id).alias("kept"),
            )
        )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's distinct shingle count, shingle set digest and sketch."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches):
            shingle_sets = similarity.hashed_sets(similarity.words(batch["text"]))
            yield with_columns(
                batch.select([*ROW_KEY, "doc_id"]),
                size=shingle_sets.lengths,
                set_digest=pa.array(
                    xxhash.xxh3_128_digest(shingle_sets[i])
                    for i in range(len(shingle_sets))
                ),
                sketch=similarity.sketches(shingle_sets).to_lists(),
            )

    schema = "doc_id bigint, size bigint, set_digest binary, sketch array<bigint>"
    return map_batches(texts, sketch_batches, f"{ROW_KEY_SCHEMA}, {schema}")


def _build_inverted_index(
    nodes: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Build prefix-filtered postings ``(node, size, count, value, rest)``.

    Only values that could be the rarest one shared by a matching pair are indexed. ``count`` is
    the number of sketches containing the value. ``rest`` is the number of the node's values that
    are at least as frequent, which is an upper bound on that pair's overlap.
    """
    sketch_values = nodes.select("node", "size", F.explode("sketch").alias("value"))
    value_counts = materialize_and_clean_shuffles(
        sketch_values.groupBy("value").count().where(F.col("count") > 1),
        f"{folder}/counts",
    )
    shared_values = salted_join(
        sketch_values, value_counts, ["value"], ["node"], value_counts
    )
    values_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "value")), asc=False
    )
    size = F.col("size")
    k = similarity.sketch_size
    threshold_pct = similarity.percent
    # If every possible match also fits entirely in its sketch, the overlap bound is exact.
    exact_min_overlap = F.when(
        100 * size <= threshold_pct * k, F.ceil(size * threshold_pct / 100)
    )
    min_overlap = exact_min_overlap.otherwise(
        max(similarity.least_hits(k, threshold_pct), 1)
    ).cast("int")
    postings = (
        # Repartition first: tasks hold too few values per node to benefit from partial aggregation.
        shared_values.repartition("node")
        .groupBy("node", "size")
        .agg(values_by_frequency.alias("values"))
        .select(
            "node",
            size,
            F.posexplode(F.slice("values", min_overlap, k)).alias("place", "entry"),
        )
        .select("node", size, "entry.*", (min_overlap + F.col("place")).alias("rest"))
    )
    return materialize_and_clean_shuffles(postings, f"{folder}/entries")


def _find_candidate_neighbours(
    postings: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(centre, node, size)`` rows, where ``centre`` is the posting list's minimum node."""
    k = similarity.sketch_size
    threshold_pct = similarity.percent
    min_hits_by_pct = F.lit([similarity.least_hits(k, pct) for pct in range(101)])

    def is_candidate_pair(a: Column, b: Column) -> Column:
        min_size = F.least(a["size"], b["size"])
        max_size = F.greatest(a["size"], b["size"])
        min_overlap = F.ceil(
            (min_size + max_size) * threshold_pct / (100 + threshold_pct)
        )
        min_hits = F.get(
            min_hits_by_pct, F.floor(100 * min_overlap / max_size).cast("int")
        )
        has_enough_values = F.least(a["rest"], b["rest"]) >= F.when(
            max_size <= k, min_overlap
        ).otherwise(min_hits)
        return (a["node"] != b["node"]) & (min_overlap <= min_size) & has_enough_values

    is_short_list = F.col("count") <= _SHORT_POSTING_LIST_SIZE
    candidates = F.filter(
        "list", lambda a: F.exists("list", lambda b: is_candidate_pair(a, b))
    )
    short_list_members = (
        postings.where(is_short_list)
        .repartition("value")
        .groupBy("value")
        .agg(F.collect_list(F.struct("node", "size", "rest")).alias("list"))
        .where(F.size("list") > 1)
        .select(candidates.alias("members"))
        .select(F.array_min("members.node").alias("centre"), F.inline("members"))
    )
    long_list_postings = postings.where(~is_short_list).withColumns(
        {"centre": F.col("node"), "count": F.lit(1)}
    )
    long_list_members = with_group_totals(
        long_list_postings, ["value"], ["node"], {"centre": F.min, "count": F.sum}
    )
    columns = ["centre", "node", "size"]
    return (
        short_list_members[columns]
        .union(long_list_members.where(F.col("count") > 1)[columns])
        .distinct()
    )


def _get_candidate_texts(
    nodes: DataFrame, neighbours: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return ``(node, text)`` for nodes with at least one candidate neighbour."""
    candidate_nodes = nodes.join(
        neighbours.select("node").distinct(), "node", "left_semi"
    )
    candidate_keys = candidate_nodes.select(
        "node", *(f"first.{name}" for name in ROW_KEY)
    )
    return (
        deduplicate_by_key(texts, ROW_KEY)
        .join(candidate_keys, ROW_KEY)
        .select("node", "text")
    )


def _cluster_candidates(
    neighbours: DataFrame, profiles: DataFrame, similarity: Similarity, folder: str
) -> DataFrame:
    """Cluster the candidates and return ``(node, component)`` for nodes with at least one edge."""
    block_id = F.col("block")
    blocked = _assign_blocks(neighbours, ["centre"])
    is_replicated = (
        F.pmod(F.xxhash64("node", "centre"), F.col("count")) < _COMMON_MEMBERS
    )
    target_blocks = F.when(is_replicated, _numbers(F.col("blocks"))).otherwise(
        F.array(block_id)
    )
    single_block_tiles = blocked.withColumn("tile", F.explode(target_blocks))
    edges = materialize_and_clean_shuffles(
        _compare(single_block_tiles, profiles, similarity), f"{folder}/links"
    )
    labels = _label_components(edges)

    labelled = blocked.where(F.col("blocks") > 1).join(labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    labelled = materialize_and_clean_shuffles(
        labelled.select("centre", "node", "size", "component"), f"{folder}/large"
    )
    if labelled.isEmpty():
        return labels
    edges = materialize_and_clean_shuffles(
        _compare(_build_block_pairs(labelled), profiles, similarity), f"{folder}/more"
    )
    return labels if edges.isEmpty() else _label_components(edges.union(labels))


def _assign_blocks(members: DataFrame, keys: list[str]) -> DataFrame:
    """Add each member's group size (``count``), block count (``blocks``) and assigned ``block``."""
    with_sizes = members.withColumns({"count": F.lit(1), "shingles": F.col("size")})
    count = F.col("count")
    num_blocks = F.greatest(
        F.least(count / _SMALL_BLOCK, F.lit(_FEW_BLOCKS)),
        count / _MAX_BLOCK_TEXTS,
        F.col("shingles") / _MAX_BLOCK_SHINGLES,
    )
    return (
        with_group_totals(
            with_sizes, keys, ["node"], {"count": F.sum, "shingles": F.sum}
        )
        .withColumn("blocks", F.ceil(num_blocks))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of blocks, unless both belong to the largest component."""
    component_sizes = members.groupBy("centre", "component").count()
    largest_components = component_sizes.groupBy("centre").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("count"),
    )
    is_outside = F.col("is_outside")
    flagged_members = salted_join(
        members, largest_components, ["centre"], ["node"], largest_components
    ).withColumn("is_outside", F.col("component") != F.col("largest"))
    blocked = (
        _assign_blocks(flagged_members, ["centre", "is_outside"])
        .withColumn("outer", F.when(is_outside, F.col("blocks")))
        .withColumn("inner", F.when(~is_outside, F.col("blocks")))
    )
    with_block_counts = with_group_totals(
        blocked, ["centre"], ["node"], {"outer": F.max, "inner": F.max}
    )
    # Blocks outside the largest component are numbered first.
    block_id = F.col("block") + F.when(is_outside, 0).otherwise(F.col("outer"))
    other_block_ids = _numbers(
        F.col("outer") + F.when(is_outside, F.col("inner")).otherwise(0)
    )
    return (
        with_block_counts.withColumn("other", F.explode(other_block_ids))
        .where(block_id != F.col("other"))
        .withColumn(
            "tile", F.array(F.least(block_id, "other"), F.greatest(block_id, "other"))
        )
    )


def _numbers(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _compare(
    members: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(node, other)`` edges connecting similar texts in each ``centre`` and ``tile``."""

    def compare_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_key(rebatch_by_size(batches), "task"):
            nodes = batch["node"].to_numpy()
            _, group_starts = np.unique(batch["task"].to_numpy(), return_index=True)
            linked_nodes = nodes[
                similarity.first_linked(
                    batch["text"], np.append(group_starts, len(batch))
                )
            ]
            yield pa.record_batch({"node": nodes, "other": linked_nodes}).filter(
                nodes != linked_nodes
            )

    tasks = members.select(F.xxhash64("centre", "tile").alias("task"), "node")
    partitioned = (
        tasks.join(profiles, "node")
        .repartition("task")
        .sortWithinPartitions("task", "node")
    )
    return map_batches(partitioned, compare_batches, "node bigint, other bigint")


def _label_components(node_pairs: DataFrame) -> DataFrame:
    edges = node_pairs.select(F.array("node", "other").alias("edge"))
    return find_connected_components(
        edges.withColumn("node", F.explode("edge")), "node", "edge"
    )
