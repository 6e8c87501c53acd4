"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Hash buckets are partitioned into cells. Each vector is shuffled to one cell per hash table and each
query to the cells of the buckets it probes, where candidates are reranked by exact distance.
Neither side is broadcast, and skewed cells are split into tiles. The probe count is tuned on the data.
"""

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrow_udf,
    ceil,
    col,
    count_if,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import FloatType

from tallyfold.llm.cross_polytope import CrossPolytopeHash
from tallyfold.llm.words import concat_ranges
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.operators.ranking import top_n_per_group
from tallyfold.sources.tables import create_summary_df
from tallyfold.storage.folders import materialize

log = logging.getLogger(__name__)

NEIGHBOURS = "query_id long, rank int, vec_id long, score double"
ROWS_PER_BUCKET = 32
ROWS_PER_STEP = 512
# Default size of one side of a tile, in total vector components (rows x dimensions).
TILE_COMPONENTS = 1 << 20


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _steps(batches: Iterator, max_rows: int = ROWS_PER_STEP) -> Iterator:
    return (
        batch[i : i + max_rows]
        for batch in batches
        for i in range(0, len(batch), max_rows)
    )


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    values = col(vector)
    if df.select(vector).schema[0].dataType.elementType != FloatType():
        values = values.cast("array<double>")
    is_finite = forall(values, lambda value: F.abs(value) < math.inf)
    df = df.filter(
        isnotnull(key) & is_finite & exists(values, lambda value: value != 0)
    )
    return df.select(col(key).cast("long").alias("id"), values.alias("vector"))


def _drop_excess_duplicates(index: DataFrame, k: int) -> tuple[DataFrame, int]:
    """Drop duplicates that cannot rank in the top ``k``; also return the approximate number dropped.

    Ties are broken by the smaller key and a query excludes only its own key, so it is enough to
    keep the ``k + 1`` smallest keys among identical vectors.
    """
    hash_counts = index.groupBy(xxhash64("vector").alias("digest")).count()
    hot_hashes = materialize(hash_counts.filter(col("count") > k + 1), "copies")
    excess_count = hot_hashes.agg(F.sum(col("count") - k - 1)).first()[0]
    if not excess_count:
        return index, 0
    hot_hashes, join_condition = broadcast_if_small(hot_hashes), xxhash64(
        "vector"
    ) == col("digest")
    regular_df, hot_df = (
        index.join(hot_hashes, join_condition, how) for how in ("anti", "semi")
    )
    capped_df = top_n_per_group(hot_df.distinct(), ["vector"], [col("id")], k + 1).drop(
        "place"
    )
    return regular_df.union(materialize(capped_df, "first-copies")), excess_count


def _sample(df: DataFrame, size: int) -> pa.Table:
    return df.orderBy(xxhash64("id"), "vector").limit(size).toArrow()


def _probes_for_recall(
    index: DataFrame,
    query_sample: pa.Table,
    hashing: CrossPolytopeHash,
    k: int,
    recall: float,
) -> int:
    """Estimate the minimum probes per table needed to reach ``recall`` on the sampled queries."""
    ids = query_sample["id"].to_numpy()
    vectors = _to_matrix(query_sample["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centered = _to_matrix(batch["vector"]) - hashing.center
            scores = (
                np.square(centered).sum(axis=1)
                - 2 * (vectors - hashing.center) @ centered.T
            )
            scores[ids[:, None] == batch["id"].to_numpy()] = np.inf
            nearest = scores.argpartition(min(k, len(batch)) - 1, axis=1)[:, :k]
            query_idx = np.repeat(np.arange(len(ids)), nearest.shape[1])
            row_idx = nearest.ravel()
            matches = batch.take(row_idx).append_column("query", pa.array(query_idx))
            yield matches.append_column("farness", pa.array(scores[query_idx, row_idx]))

    candidates = index.mapInArrow(
        brute_force_search, f"{index.schema.toDDL()}, query long, farness double"
    )
    candidates = candidates.filter(col("farness") < math.inf)
    ground_truth = top_n_per_group(
        candidates, ["query"], [col("farness"), col("id")], k
    ).toArrow()
    if not len(ground_truth):
        return 1
    true_buckets = hashing.probe(_to_matrix(ground_truth["vector"]))
    query_idx = ground_truth["query"].to_numpy()
    probes = 1
    while True:
        probed = hashing.probe(vectors, probes)
        sample_recall = np.mean(
            [
                (probed[i] == buckets).any()
                for i, buckets in zip(query_idx, true_buckets)
            ]
        )
        if sample_recall >= recall:
            log.info(
                "%d of %d buckets give a recall of %.3f",
                probes,
                hashing.buckets,
                sample_recall,
            )
            return probes
        probes = math.ceil(probes * 1.2)


def _top_k_indices(
    ids: np.ndarray, distances: np.ndarray, k: int, max_repeats: int
) -> np.ndarray:
    """Return indices of the ``k`` nearest distinct ids in order. Assumes at most ``max_repeats`` rows per id."""
    indices = np.arange(len(ids))
    if len(ids) > k * max_repeats:
        indices = indices[
            distances <= np.partition(distances, k * max_repeats)[k * max_repeats]
        ]
    indices = indices[np.lexsort((ids[indices], distances[indices]))]
    return indices[np.sort(np.unique(ids[indices], return_index=True)[1])[:k]]


def _rerank(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries within its probed buckets, by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        entries = entries.sort_by("bucket")
        ids = entries["id"].to_numpy()
        buckets = entries["bucket"].to_numpy()
        vectors = _to_matrix(entries["vector"])
        # The same vector can appear once per hash table.
        max_repeats = np.unique(ids, return_counts=True)[1].max()
        query_columns = (
            queries["id"].to_numpy(),
            _to_matrix(queries["vector"]),
            queries["probed"].to_numpy(),
        )
        for query_id, vector, probed in zip(*query_columns):
            starts = np.searchsorted(buckets, probed)
            indices = concat_ranges(
                starts, np.searchsorted(buckets, probed, "right") - starts
            )
            indices = indices[ids[indices] != query_id]
            diffs = vectors.take(indices, axis=0)
            diffs -= vector
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            top_k = _top_k_indices(ids[indices], distances, k, max_repeats)
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], distances[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _replicate_to_tiles(
    queries: DataFrame, entries: DataFrame, tile_rows: int
) -> list[DataFrame]:
    """Salt both sides of each cell into blocks, and replicate rows to cover every pair of blocks."""
    sides = {"query": queries, "entry": entries}
    tagged_dfs = [
        df.select("cell", lit(side).alias("side")) for side, df in sides.items()
    ]
    block_counts = (
        ceil(count_if(col("side") == side) / tile_rows).alias(side) for side in sides
    )
    cell_shapes = (
        tagged_dfs[0]
        .union(tagged_dfs[1])
        .groupBy("cell")
        .agg(*block_counts)
        .filter("query > 0 AND entry > 0")
    )
    cell_shapes = broadcast_if_small(materialize(cell_shapes, "cells"))
    return [
        sides[side]
        .join(cell_shapes, "cell")
        .withColumn(side, pmod(xxhash64("id"), side))
        .withColumn(other_side, explode(sequence(lit(0), col(other_side) - 1)))
        for side, other_side in (("query", "entry"), ("entry", "query"))
    ]


def _search(
    index: DataFrame,
    queries: DataFrame,
    hashing: CrossPolytopeHash,
    probes: int,
    k: int,
    tile_rows: int,
) -> DataFrame:
    # Size cells at half a tile on average, so that only skewed cells are split.
    num_cells = math.ceil(
        2 * len(hashing.signs) * hashing.buckets * ROWS_PER_BUCKET / tile_rows
    )

    def assign_buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _steps(batches):
            yield pa.array(
                list(hashing.probe(_to_matrix(vectors))[:, :, 0]), pa.list_(pa.int64())
            )

    def group_probes_by_cell(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches, math.ceil(ROWS_PER_STEP / math.sqrt(probes))):
            probed = hashing.probe(_to_matrix(batch["vector"]), probes).reshape(
                len(batch), -1
            )
            query_cell_keys = (
                np.arange(len(batch))[:, None] * num_cells + probed % num_cells
            ).ravel()
            order = np.argsort(query_cell_keys)
            unique_keys, starts = np.unique(query_cell_keys[order], return_index=True)
            offsets = np.append(starts, len(order)).astype(np.int32)
            bucket_lists = pa.ListArray.from_arrays(offsets, probed.ravel()[order])
            cell_queries = batch.take(unique_keys // num_cells).append_column(
                "probed", bucket_lists
            )
            yield cell_queries.append_column("cell", pa.array(unique_keys % num_cells))

    bucket = explode(array_compact(arrow_udf(assign_buckets, "array<long>")("vector")))
    entries = index.withColumn("bucket", bucket).withColumn(
        "cell", col("bucket") % num_cells
    )
    schema = f"{queries.schema.toDDL()}, probed array<long>, cell long"
    tiled_dfs = _replicate_to_tiles(
        queries.mapInArrow(group_probes_by_cell, schema), entries, tile_rows
    )
    grouped_queries, grouped_entries = (
        df.groupBy("cell", "query", "entry") for df in tiled_dfs
    )
    candidates = grouped_queries.cogroup(grouped_entries).applyInArrow(
        lambda left, right: _rerank(left, right, k),
        "query_id long, vec_id long, score double",
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked = top_n_per_group(
        deduplicated, ["query_id"], [col("score"), col("vec_id")], k
    )
    ranked = ranked.select("query_id", col("place").alias("rank"), "vec_id", "score")
    return materialize(ranked, "neighbours")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.97,
    tables: int = 4,
    sample_rows: int = 100,
    tile_rows: int | None = None,
    seed: int = 13,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours.

    The output columns are query_id, rank (1-based), vec_id and score (Euclidean distance).

    Every vector is indexed. Sampling is used only to fit the index's centre and scale, on
    ``sample_rows`` vectors, and to tune the probe count, on the same number of queries. Ground truth
    for those queries comes from a brute-force search over all vectors, and the probe count grows
    until it meets the ``recall`` target. Queries with fewer than ``k`` results are retried with more
    probes until they have ``k`` or have probed every bucket. Heavily duplicated vectors are indexed
    only under the keys that can win a tie, so excess duplicates add no search cost.

    A query never matches its own key, and ties are broken by the smaller key. Rows are dropped if
    the key is null, or the vector is null, all zeros, has a non-finite component or does not have
    the most common dimension. Duplicate keys count once, using the nearest row. Other columns are
    ignored. The result is empty if there are no valid vectors or queries.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    index, pending_queries = _select_valid_vectors(
        vectors, key, vector
    ), _select_valid_vectors(queries, key, vector)
    results = create_summary_df(vectors.sparkSession, [], NEIGHBOURS)
    dim_counts = index.groupBy(F.size("vector").alias("length")).count()
    dim, vector_count = dim_counts.orderBy(desc("count"), "length").first() or (0, 0)
    index, pending_queries = (
        df.filter(F.size("vector") == dim) for df in (index, pending_queries)
    )
    query_sample = _sample(pending_queries, sample_rows)
    if not len(query_sample):
        return results
    index, excess_count = _drop_excess_duplicates(index, k)
    index_sample = _to_matrix(_sample(index, sample_rows)["vector"])
    hashing = CrossPolytopeHash(
        index_sample, (vector_count - excess_count) / ROWS_PER_BUCKET, tables, seed
    )
    probes = _probes_for_recall(index, query_sample, hashing, k, recall)
    tile_rows = tile_rows or math.ceil(TILE_COMPONENTS / dim)
    while True:
        neighbours = _search(index, pending_queries, hashing, probes, k, tile_rows)
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        pending_queries = pending_queries.join(completed_ids.toDF("id"), "id", "anti")
        if probes >= hashing.buckets or pending_queries.isEmpty():
            return results.union(neighbours)
        results = results.union(neighbours.join(completed_ids, "query_id", "semi"))
        probes *= 4
