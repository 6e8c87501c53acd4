"""Group near-duplicate documents using b-bit MinHash, with no limit on group size.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH bucket in any band become candidates.
3. Each node is compared with one representative: the most similar of its buckets' minimum-id
   nodes. This takes linear work and connects most of each group.
4. Candidates still in different groups are compared exhaustively, in tiles of bounded size. Each
   tile returns only the edges that merge groups rather than all matching pairs.

Candidates are prefiltered with packed signatures, and every match is verified against the full
shingle sets. Only candidate texts are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    make_valid_utf8,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallyfold.llm.columns import unused_name
from tallyfold.llm.components import merge_components, replace_with_parents, flatten
from tallyfold.llm.minhash import SKETCH_TYPE, MinHash
from tallyfold.llm.tasks import SLICE_BYTES, map_texts, release_memory
from tallyfold.llm.words import sizes_to_offsets
from tallyfold.operators.joins import broadcast_if_small
from tallyfold.storage.folders import materialize

TILE_KEYS = ["bucket", "low", "high"]
# Target shingles per block. Each node adds an overhead of NODE_SHINGLES to its own count.
BLOCK_SHINGLES = 1 << 20
NODE_SHINGLES = 512
PAIRS_PER_STEP = 64


def _link_to_representatives(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a forest of verified edges from nodes to their most similar bucket representatives."""

    def estimate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(minhash.estimate(minhash.unpack(left), minhash.unpack(right)))

    def verify(left: pa.Array, right: pa.Array) -> pa.Array:
        is_match = []
        for start in range(0, len(left), PAIRS_PER_STEP):
            sets = (
                minhash.shingle_sets(side[start : start + PAIRS_PER_STEP])
                for side in (left, right)
            )
            for left_set, right_set in zip(*sets):
                n_shared = len(np.intersect1d(left_set, right_set, assume_unique=True))
                is_match.append(
                    n_shared > 0
                    and minhash.is_link(n_shared, len(left_set), len(right_set))
                )
        release_memory()
        return pa.array(is_match, pa.bool_())

    def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        joined = pairs.join(values.toDF("id", "own"), "id")
        return joined.join(values.toDF("parent", "other"), "parent")

    pairs = (
        members.filter("id != leader")
        .select("id", col("leader").alias("parent"))
        .distinct()
    )
    best_pairs = (
        join_pair_values(pairs, nodes.select("id", "signature"))
        .select(
            "id",
            "parent",
            arrow_udf(estimate, "double")("own", "other").alias("estimate"),
        )
        .groupBy("id")
        .agg(
            min_by("parent", struct(-col("estimate"), "parent")).alias("parent"),
            F.max("estimate").alias("estimate"),
        )
        .filter(col("estimate") >= minhash.lowest_estimate)
    )
    is_match = explode(array(arrow_udf(verify, "boolean")("own", "other"))).alias(
        "linked"
    )
    return (
        join_pair_values(best_pairs, texts)
        .select("id", "parent", is_match)
        .filter("linked")
        .drop("linked")
    )


def _build_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Partition multi-group buckets into blocks and assign their members to tiles (block pairs).

    The blocks of a bucket's largest group come last and are not paired with one another.
    """
    load = F.sum(col("n_shingles") + NODE_SHINGLES) / block_shingles
    is_split = F.sum("load") > 1
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(load.alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("groups"),
            when(is_split, max_by("group", "load")).alias("largest"),
            ceil(F.sum("load") - F.max("load")).alias("mixed"),
            when(is_split, ceil(F.max("load"))).otherwise(0).alias("settled"),
        )
        .filter("groups > 1")
    )
    id_hash = xxhash64("id")
    in_largest = col("group") == col("largest")
    n_mixed = col("mixed")
    n_largest = col("settled")
    block = when(in_largest, n_mixed + pmod(id_hash, n_largest)).otherwise(
        pmod(id_hash, n_mixed)
    )
    n_partners = when(in_largest, n_mixed).otherwise(n_mixed + n_largest)
    return (
        members.join(materialize(bucket_stats, "open-buckets"), "bucket")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*TILE_KEYS, "band", "block", "id", "group")
    )


def _find_candidate_pairs(
    tile: pa.Table, minhash: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows of a tile's first block with their candidate matches in the second block.

    Pairs that also collide in an earlier band are skipped, since that band's tile handles them.
    """
    blocks, groups, sizes = (
        tile[name].to_numpy() for name in ("block", "group", "n_shingles")
    )
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    signatures = minhash.unpack(tile["signature"])
    prior_buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, :band]
    )
    high_rows = np.flatnonzero(blocks == high)
    for row in np.flatnonzero(blocks == low):
        candidates = high_rows[
            (groups[high_rows] != groups[row]) & ((high_rows > row) | (low != high))
        ]
        candidates = candidates[
            minhash.is_link(
                np.minimum(sizes[candidates], sizes[row]), sizes[candidates], sizes[row]
            )
        ]
        candidates = candidates[
            minhash.estimate(signatures[row], signatures[candidates])
            >= minhash.lowest_estimate
        ]
        candidates = candidates[
            (prior_buckets[candidates] != prior_buckets[row]).all(axis=1)
        ]
        if len(candidates):
            yield row, candidates


def _verify_candidate_pairs(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify a tile's candidates and return only the edges (``a``, ``b``) that merge groups."""
    sets = minhash.shingle_sets(tile["text"].combine_chunks())
    sizes = np.array([len(shingles) for shingles in sets])
    starts = sizes_to_offsets(sizes)
    unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    in_row = np.zeros(len(unique_shingles), bool)
    groups = tile["group"].to_numpy().copy()
    edges = []
    for row, candidates in _find_candidate_pairs(tile, minhash):
        candidates = candidates[groups[candidates] != groups[row]]
        bounds = sizes_to_offsets(sizes[candidates])
        candidate_codes = codes[
            np.arange(bounds[-1])
            + np.repeat(starts[candidates] - bounds[:-1], sizes[candidates])
        ]
        row_codes = codes[starts[row] : starts[row + 1]]
        in_row[row_codes] = True
        n_shared = np.diff(sizes_to_offsets(in_row[candidate_codes])[bounds])
        in_row[row_codes] = False
        is_match = (n_shared > 0) & minhash.is_link(
            n_shared, sizes[row], sizes[candidates]
        )
        for other_group in set(groups[candidates[is_match]].tolist()):
            edges.append({"a": groups[row], "b": other_group})
            groups[groups == other_group] = groups[row]
    return pa.Table.from_pylist(edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))


def _link_remainder(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Prefilter tiles by signature, then join and verify texts only for rows with a candidate."""

    def prefilter(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for row, candidates in _find_candidate_pairs(tile, minhash):
            has_candidate[row] = has_candidate[candidates] = True
        return tile.filter(has_candidate)

    def verify(tile: pa.Table) -> pa.Table:
        edges = _verify_candidate_pairs(tile, minhash)
        if tile.nbytes > SLICE_BYTES:
            release_memory()
        return edges

    tile_sketches = tiles.join(nodes, "id")
    filtered = tile_sketches.groupBy(*TILE_KEYS).applyInArrow(
        prefilter, tile_sketches.schema
    )
    return (
        filtered.join(texts, "id")
        .groupBy(*TILE_KEYS)
        .applyInArrow(verify, "a long, b long")
    )


def _link_shared_keys(
    sketches: DataFrame, unique_sketches: DataFrame, forest: DataFrame
) -> DataFrame:
    """Return edges connecting the groups of distinct texts that share a document key."""
    text_counts = sketches.groupBy("id").agg(
        count_distinct("fingerprint").alias("texts")
    )
    shared_keys = sketches.join(text_counts.filter("texts > 1"), "id").selectExpr(
        "id a", "fingerprint"
    )
    edges = shared_keys.join(
        unique_sketches.selectExpr("id b", "fingerprint"), "fingerprint"
    )
    return replace_with_parents(
        replace_with_parents(edges, "a", forest), "b", forest
    ).select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group near-duplicates and return each row's integer key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key in the document's connected component, and ``kept`` is true
    for the document with that key. Words are split on ASCII whitespace, ASCII letters are
    lowercased, and texts are never truncated. ``block_shingles`` affects only task size.

    Null or blank text has no shingles and never matches. Rows with a null key never match either;
    they are kept and have a null component. Rows that share a key are treated as one document that
    can match on any of their texts, and each gets an output row. Other columns are ignored, and
    empty input produces empty output.
    """
    df = docs.select(col(key).cast("long").alias("id"), col(text).alias("text"))
    sketch = map_texts(col("text"), minhash.sketch, SKETCH_TYPE)
    sketches = materialize(df.select("id", inline(array(sketch))), "sketches")
    valid_sketches = sketches.filter("n_shingles > 0 AND id IS NOT NULL")
    unique_sketches = materialize(
        valid_sketches.groupBy(*SKETCH_TYPE.names).agg(F.min("id").alias("id")), "sets"
    )

    entries = unique_sketches.select(
        "id", "n_shingles", posexplode("buckets").alias("band", "bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    representatives = materialize(
        id_ranges.filter("leader != last").drop("last"), "leaders"
    )
    members = materialize(entries.join(representatives, "bucket"), "members")
    candidates = broadcast_if_small(
        materialize(members.select("id").distinct(), "candidates")
    )
    nodes = unique_sketches.join(candidates, "id", "semi").drop("fingerprint")
    texts = df.dropna().join(candidates, "id", "semi")
    texts = materialize(
        texts.withColumn("text", make_valid_utf8("text")).distinct(), "texts"
    )

    forest = flatten(_link_to_representatives(members, nodes, texts, minhash))
    grouped = replace_with_parents(
        members.withColumn("group", col("id")), "group", forest
    )
    tiles = _build_tiles(materialize(grouped, "groups"), block_shingles)
    edges = _link_remainder(tiles, nodes, texts, minhash)
    forest = merge_components(
        forest, edges.union(_link_shared_keys(valid_sketches, unique_sketches, forest))
    )

    canonical_ids = unique_sketches.select("fingerprint", col("id").alias("root"))
    with_roots = replace_with_parents(
        sketches.join(canonical_ids, "fingerprint", "left"), "root", forest
    )
    component = when(isnotnull("id"), coalesce("root", "id"))
    return with_roots.select(
        col("id").alias(key),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest key in each near-duplicate group.

    All columns are preserved. If several rows share a retained key, only the one whose text sorts
    first is kept. Blank texts and rows with a null key are never dropped as near-duplicates.
    """
    groups = near_duplicate_groups(docs, minhash, key=key, text=text)
    temp_col = unused_name(docs, "key")
    key_stats = groups.dropna(subset=key).groupBy(col(key).alias(temp_col))
    key_stats = key_stats.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicate_keys = materialize(key_stats.filter("NOT kept OR rows > 1"), "duplicates")

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(keys.select(temp_col)), col(key) == col(temp_col), how
        )

    first_row = min_by(struct("*"), struct(text)).alias(temp_col)
    deduplicated = (
        filter_by_keys(duplicate_keys.filter("kept"), "semi")
        .groupBy(key)
        .agg(first_row)
    )
    return filter_by_keys(duplicate_keys, "anti").union(
        deduplicated.select(f"{temp_col}.*")
    )
