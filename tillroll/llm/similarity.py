"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Identical texts are deduplicated into one node, however many copies there are.
2. Nodes are shuffled on their band hashes. The smallest node in a shared bucket is that bucket's leader.
3. Buckets with the same leader form a group, so near duplicates are compared once rather than once per band. A large
   group is first pruned of texts that only share its boilerplate and provably have no link. It is then split into
   blocks, and each pair of blocks is a tile that fits in one task.
4. A tile compares the full n-gram sets of its candidates. Each pair belongs to exactly one tile, which emits only
   link counts and a spanning forest, so the pairs of a large group are never materialized as rows.

Counting links needs every tile of a group. Deduplication needs only the clusters, so it starts with the tiles of
adjacent blocks and then skips all pairs that are already connected. Its cost stays linear on near duplicates.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.rows import (
    join_on_row_key,
    materialize_aggregates,
    keyed_texts,
    materialize_and_release,
)
from tillroll.llm.text import (
    GOLDEN_GAMMA,
    distinct_pairs,
    map_texts,
    ngram_hashes,
    offsets,
    mix64,
    split_words,
)
from tillroll.sources.workspace import materialize

# Shared n-grams are counted by multiplying 0/1 matrices with this many n-grams at a time.
_NGRAMS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the similarity join.

    Two texts are linked if their sets of lowercased word n-grams of size `ngram` have a Jaccard similarity of at least
    `threshold`. A pair exactly at the threshold is found with probability `recall`, and more similar pairs with higher
    probability. No pair below the threshold is ever linked. `max_hashes` limits the signature length, and the two
    block sizes limit the memory used by a tile.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 256
    block_bytes: int = 2 << 20

    def banding(self) -> tuple[int, int]:
        """Return the `(num_bands, rows_per_band)` that meet the recall with the most rows, minimizing false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.ngram > 0):
            raise ValueError(
                f"{self} needs 0 < threshold <= 1, 0 < recall < 1 and a positive n-gram size"
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (
                    1 - math.pow(1 - self.threshold**rows_per_band, num_bands)
                    >= self.recall
                ):
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall} at {self.threshold}"
        )


def jaccard_join(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other rows linked to it) for each input row.

    A cluster is a connected component of the links, and its `class_id` is its smallest `doc_id`. Duplicate rows count
    as copies of each other. A text of fewer than `ngram` words is linked only to texts with the same words, so null,
    empty and blank texts form one cluster. `class_id` is null only if every `doc_id` in the cluster is null.
    """
    return _assign_clusters(docs, rule, _count_links).select(
        "key.doc_id", "class_id", "n_links"
    )


def similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return linked pairs of distinct texts as `(doc_id, other_id, jaccard)`, using the smallest id of each text.

    The result is quadratic in the size of a group of near duplicates. Prefer `jaccard_join` on an unknown corpus.
    """

    def list_links(tile: pa.Table) -> pa.Table:
        left, right, jaccard = _find_tile_links(tile, rule)
        return pa.table(
            {
                "a": tile["doc_id"].take(left),
                "b": tile["doc_id"].take(right),
                "jaccard": jaccard,
            }
        )

    tiles = _group_into_tiles(
        _find_candidates(docs, _build_nodes(_compute_signatures(docs, rule)), rule),
        _block_range(F.col("blocks")),
    )
    links = tiles.applyInArrow(list_links, "a long, b long, jaccard double")
    return links.select(
        F.least("a", "b").alias("doc_id"),
        F.greatest("a", "b").alias("other_id"),
        "jaccard",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `jaccard_join` cluster, the one with the smallest `doc_id`, with all its columns."""
    representative_keys = (
        _assign_clusters(docs, rule, _find_components)
        .where("key = first.key")
        .select("key")
    )
    return join_on_row_key(docs, representative_keys, "left_semi", once=True)


def drop_lsh_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(recall=0.99, max_hashes=64),
) -> DataFrame:
    """Keep the documents that have the smallest key in all of their LSH buckets.

    Candidate pairs are not verified, so this is only suitable for training samples.
    """
    band_buckets = keyed_texts(docs).select(
        "key", F.posexplode(_band_hashes(rule)).alias("band", "bucket")
    )
    leader_counts = (
        band_buckets.groupBy("band", "bucket")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    return join_on_row_key(
        docs,
        leader_counts.where(F.col("count") == rule.banding()[0]).select("key"),
        "left_semi",
        once=True,
    )


def _assign_clusters(
    docs: DataFrame,
    rule: SimilarityConfig,
    link_fn: Callable[[DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Return each row's `key`, `class_id` and `n_links`, with its cluster's representative document as `first`.

    `link_fn` maps the candidates to one `(node, root, links)` row per linked node.
    """
    signatures = materialize(_compute_signatures(docs, rule), "signatures")
    nodes = _build_nodes(signatures)
    linked_nodes = link_fn(_find_candidates(docs, nodes, rule), rule)
    nodes = materialize(
        nodes.drop("bands").join(linked_nodes, "node", "left"), "linked-nodes"
    )
    representatives = materialize_aggregates(
        nodes.where("root IS NOT NULL"),
        ["root"],
        F.min("first").alias("first_of_class"),
    )
    text_clusters = (
        nodes.withColumn("root", F.coalesce("root", "node"))
        .join(representatives, "root", "left")
        .select(
            "digest",
            F.coalesce("first_of_class", "first").alias("first"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    class_id = F.col("first.key.doc_id").alias("class_id")
    return signatures.join(text_clusters, "digest").select(
        "key", "first", class_id, "n_links"
    )


def _count_links(candidates: DataFrame, rule: SimilarityConfig) -> DataFrame:
    forests = _build_forests(
        _group_into_tiles(candidates, _block_range(F.col("blocks"))), rule
    )
    return (
        forests.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_resolve_roots(forests), "node")
    )


def _find_components(candidates: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the same roots as `_count_links`, without counting links or comparing already connected nodes."""
    block = F.col("block")
    adjacent_blocks = F.sequence(
        F.greatest(block - 1, F.lit(0)), F.least(block + 1, F.col("blocks") - 1)
    )
    roots = _resolve_roots(
        _build_forests(_group_into_tiles(candidates, adjacent_blocks), rule)
    )
    large_group_members = candidates.where("blocks > 2")
    if not large_group_members.isEmpty():
        members = large_group_members.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        roots = _resolve_roots(
            roots.union(
                _build_forests(_unconnected_member_tiles(members, rule), rule).drop(
                    "links"
                )
            )
        )
    return roots.withColumn("links", F.lit(None).cast("long"))


def _unconnected_member_tiles(
    members: DataFrame, rule: SimilarityConfig
) -> GroupedData:
    """Build tiles that compare the members outside a group's largest component with all members of the group."""
    component_sizes = members.groupBy("leader", "root").agg(
        F.count("*").alias("texts"), F.sum("bytes").alias("bytes")
    )
    largest = F.max(F.struct("texts", "bytes", "root"))
    block_count = _block_count(
        F.sum("texts") - largest["texts"], F.sum("bytes") - largest["bytes"], rule
    )
    groups = materialize_aggregates(
        component_sizes,
        ["leader"],
        largest["root"].alias("core"),
        block_count.alias("stray_blocks"),
    )
    is_unconnected = F.col("root") != F.col("core")
    num_unconnected_blocks = F.col("stray_blocks")
    block = F.when(
        is_unconnected, F.pmod(F.xxhash64("node"), num_unconnected_blocks)
    ).otherwise(num_unconnected_blocks + F.col("block"))
    reassigned_members = members.join(
        groups.where(num_unconnected_blocks > 0), "leader"
    ).withColumn("block", block)
    return _group_into_tiles(
        reassigned_members,
        _block_range(
            num_unconnected_blocks
            + F.when(is_unconnected, F.col("blocks")).otherwise(0)
        ),
    )


def _build_forests(tiles: GroupedData, rule: SimilarityConfig) -> DataFrame:
    def build_forest(tile: pa.Table) -> pa.Table:
        return _build_tile_forest(tile, *_find_tile_links(tile, rule)[:2])

    return materialize(
        tiles.applyInArrow(build_forest, "node long, root long, links long"), "links"
    )


def _resolve_roots(forests: DataFrame) -> DataFrame:
    components = connected_components(forests.select("node", "root"))
    return components.union(
        components.select("root").distinct().select(F.col("root").alias("node"), "root")
    )


def _compute_signatures(docs: DataFrame, rule: SimilarityConfig) -> DataFrame:
    return keyed_texts(docs).select(
        "key",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("bytes"),
        _band_hashes(rule).alias("bands"),
    )


def _build_nodes(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct text, with a node id. The ids only affect work distribution, never the result."""
    distinct_texts = signatures.groupBy("digest").agg(
        F.min(F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")).alias("first"),
        F.count("*").alias("copies"),
        F.first("bytes").alias("bytes"),
        F.first("bands").alias("bands"),
    )
    return materialize(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `ngram_hashes` of the lowercased texts. The hashes are consistent across tasks."""
    words = split_words(texts)
    vocabulary = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return ngram_hashes(
        words,
        ngram_size,
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ),
    )


def _band_hashes(rule: SimilarityConfig) -> Column:
    num_bands, rows_per_band = rule.banding()
    multipliers = mix64(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)

    def hash_bands(texts: pa.Array) -> pa.Array:
        ngrams, counts = _hash_ngrams(texts, rule.ngram)
        # Multiplying by an odd number permutes the odd 32-bit values, and the n-gram hashes are already well mixed.
        values = ngrams.astype(np.uint32) | np.uint32(1)
        starts = offsets(counts)[:-1]
        permuted = np.empty_like(values)
        hashes = np.zeros((num_bands, len(texts)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
            hashes[i // rows_per_band] = (
                hashes[i // rows_per_band] * GOLDEN_GAMMA + minhashes
            )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * num_bands, hashes.T.ravel().view(np.int64)
        )

    return map_texts(hash_bands, "array<long>", F.col("text"))


def _find_candidates(
    docs: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return one row per `leader` and group member, with the member's text, its `block` and the block count `blocks`."""
    band_buckets = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared_buckets = materialize_aggregates(
        band_buckets,
        ["band", "bucket"],
        F.min("node").alias("leader"),
        F.count("*").alias("size"),
        having=F.col("size") > 1,
    )
    # Two nodes share a band's bucket if and only if they have the same leader in it. A singleton is its own leader.
    leaders = F.array(
        *(F.coalesce(F.col("led")[band], "node") for band in range(rule.banding()[0]))
    )
    members = (
        band_buckets.join(shared_buckets, ["band", "bucket"])
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "leader"))).alias("led")
        )
        .join(nodes, "node")
        .select(
            "first.key",
            "node",
            "copies",
            "bytes",
            leaders.alias("leaders"),
            F.map_values("led").alias("groups"),
        )
    )
    texts = (
        keyed_texts(docs)
        .join(members.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
    )
    texts = materialize_and_release(
        texts.withColumn("doc_id", F.col("key.doc_id").cast("long")), "candidates"
    )
    candidates = _assign_blocks(
        texts.withColumn("leader", F.explode(F.array_distinct("groups"))).drop(
            "groups"
        ),
        rule,
    )
    large_group_members = candidates.where("blocks > 2")
    if large_group_members.isEmpty():
        return candidates
    isolated_nodes = _find_isolated_nodes(
        large_group_members.dropDuplicates(["node"]), rule
    )
    remaining = candidates.join(
        isolated_nodes, F.expr("node = loner AND blocks > 2"), "left_anti"
    )
    return _assign_blocks(
        materialize(remaining.drop("blocks"), "remaining-candidates"), rule
    )


def _find_isolated_nodes(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the nodes that cannot reach the threshold because too many of their n-grams occur in no other input text."""

    def distinct_ngrams(chunk: pa.Array) -> pa.Array:
        hashes, counts = _hash_ngrams(chunk, rule.ngram)
        return pa.array(
            map(np.unique, np.split(hashes.view(np.int64), offsets(counts)[1:-1])),
            pa.list_(pa.int64()),
        )

    ngrams = map_texts(distinct_ngrams, "array<long>", F.col("text"))
    return (
        texts.select("node", ngrams.alias("ngrams"))
        .withColumn("size", F.size("ngrams"))
        .select("node", "size", F.explode_outer("ngrams").alias("ngram"))
        .groupBy("ngram")
        .agg(
            F.count("*").alias("holders"),
            F.min("node").alias("loner"),
            F.min("size").alias("size"),
        )
        .where("holders = 1")
        .groupBy("loner", "size")
        .count()
        .where((F.col("size") - F.col("count")) / F.col("size") < rule.threshold)
        .select("loner")
    )


def _assign_blocks(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    num_blocks = _block_count(F.count("*"), F.sum("bytes"), rule).alias("blocks")
    multi_block_groups = materialize_aggregates(
        members, ["leader"], num_blocks, having=F.col("blocks") > 1
    )
    with_block_count = members.join(multi_block_groups, "leader", "left").fillna(
        1, subset=["blocks"]
    )
    return with_block_count.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))


def _block_count(
    num_texts: Column, total_bytes: Column, rule: SimilarityConfig
) -> Column:
    return F.least(
        F.ceil(
            F.greatest(num_texts / rule.block_texts, total_bytes / rule.block_bytes)
        ),
        num_texts,
    )


def _block_range(num_blocks: Column) -> Column:
    return F.sequence(F.lit(0), num_blocks - 1)


def _group_into_tiles(candidates: DataFrame, other_blocks: Column) -> GroupedData:
    """Replicate each candidate to the tiles that pair its block with each of `other_blocks` in its group."""
    return (
        candidates.withColumn("other", F.explode(other_blocks))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
        .select(
            "leader",
            "left",
            "right",
            "block",
            "node",
            "doc_id",
            "copies",
            "leaders",
            "text",
        )
        .groupBy("leader", "left", "right")
    )


def _find_tile_links(
    tile: pa.Table, rule: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of the linked pairs whose smallest common leader is this tile's."""
    leader, left_block, right_block = (
        tile[name][0].as_py() for name in ("leader", "left", "right")
    )
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    leaders = pc.list_flatten(tile["leaders"]).to_numpy().reshape(len(tile), -1)
    left_leaders = leaders[left, None]
    same_bucket = left_leaders == leaders[right]
    is_candidate = (same_bucket & (left_leaders == leader)).any(axis=2) & ~(
        same_bucket & (left_leaders < leader)
    ).any(axis=2)
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left_block == right_block else is_candidate
    )
    if len(rows) == 0:
        return rows, columns, np.zeros(0)
    set_sizes, intersection_sizes = _count_common_ngrams(
        tile["text"].combine_chunks(), left, right, rule.ngram
    )
    left = left[rows]
    right = right[columns]
    intersection_sizes = intersection_sizes[rows, columns]
    jaccard = intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
    is_linked = jaccard >= rule.threshold
    return left[is_linked], right[is_linked], jaccard[is_linked]


def _count_common_ngrams(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's n-gram set and the intersection size for every (left, right) pair of texts."""
    hashes, counts = ngram_hashes(split_words(pc.utf8_lower(texts)), ngram_size)
    ngram_ids = pa.array(hashes).dictionary_encode().indices.to_numpy()
    ngrams, text_indices = distinct_pairs(
        ngram_ids, np.repeat(np.arange(len(texts)), counts)
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(ngrams) > 1
    shared_mask = is_shared[ngrams]
    columns = (np.cumsum(is_shared) - 1)[ngrams[shared_mask]]
    text_indices = text_indices[shared_mask]
    intersection_sizes = np.zeros((len(left), len(right)))
    num_shared = int(is_shared.sum())
    for start in range(0, num_shared, _NGRAMS_PER_PRODUCT):
        lo, hi = np.searchsorted(columns, [start, start + _NGRAMS_PER_PRODUCT])
        incidence = np.zeros(
            (len(texts), min(_NGRAMS_PER_PRODUCT, num_shared - start)), np.float32
        )
        incidence[text_indices[lo:hi], columns[lo:hi] - start] = 1
        intersection_sizes += incidence[left] @ incidence[right].T
    return set_sizes, intersection_sizes


def _build_tile_forest(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Return each linked node's root (the smallest node reachable within the tile) and its count of linked documents."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.zeros(len(tile), np.int64)
    roots = nodes.copy()
    np.add.at(link_counts, src, copies[dst])
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "root": roots[is_linked],
            "links": link_counts[is_linked],
        }
    )
