"""Cluster communities by commenter overlap.

Overlap counts are the product of the membership matrix and its transpose. For typical authors, community pairs are
enumerated directly. That grows quadratically for bots that comment everywhere, so their communities are split into
blocks and tasks compute the product one tile at a time. Both methods are exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, explode, expr

from threadscope.operators.columns import sum_columns
from threadscope.operators.ranking import with_position
from threadscope.operators.skew import salted_join
from threadscope.operators.trees import find_roots
from threadscope.schemas import DELETED_AUTHOR
from threadscope.workspace import materialize

BLOCK_SIZE = 512

# Maximum number of communities per author for which pairs are enumerated directly.
MAX_PAIRED = 32

# Maximum number of authors per matrix multiplication, regardless of the Arrow batch size.
_AUTHORS_PER_MATMUL = 10_000


def get_memberships(comments: DataFrame) -> DataFrame:
    """Return the distinct (``subreddit``, ``author``) pairs, excluding deleted accounts."""
    return (
        comments.filter(col("author") != DELETED_AUTHOR)
        .select("subreddit", "author")
        .distinct()
    )


def find_nearest_communities(
    memberships: DataFrame, block_size: int = BLOCK_SIZE, max_paired: int = MAX_PAIRED
) -> DataFrame:
    """Find each community's ``nearest`` neighbour by Jaccard similarity of authors, breaking ties by smallest name."""
    memberships = materialize(memberships)
    # Indexing by descending size puts most memberships in the first blocks, so most authors span only a few tiles.
    sizes = memberships.groupBy("subreddit").agg(count("*").alias("size"))
    communities = materialize(
        with_position(sizes, [desc("size"), "subreddit"], "place", start=0)
    )
    high_degree_authors = materialize(
        memberships.groupBy("author").count().filter(col("count") > max_paired)
    )
    indexed = salted_join(memberships, communities, "subreddit", "author").select(
        "author", "place"
    )
    indexed = materialize(
        salted_join(indexed, high_degree_authors, "author", "place", "left")
    )

    author_communities = (
        indexed.filter("count is null")
        .groupBy("author")
        .agg(collect_list("place").alias("places"))
    )
    direct_pairs = author_communities.withColumn("place", explode("places")).selectExpr(
        "place", "explode(places) as other", "1L as n"
    )
    overlaps = direct_pairs.union(
        _count_shared_authors_by_tile(indexed.filter("count is not null"), block_size)
    )
    overlaps = materialize(
        overlaps.filter("place != other")
        .groupBy("place", "other")
        .agg(*sum_columns("n"))
    )

    candidates = communities.selectExpr(
        "place as other", "subreddit as name", "size as other_size"
    )
    pairs = salted_join(
        salted_join(overlaps, candidates, "other", "place"),
        communities,
        "place",
        "other",
    )
    nearest = pairs.groupBy("subreddit").agg(
        expr("min(struct(-n / (size + other_size - n), name)).name as nearest")
    )
    return communities.join(nearest, "subreddit", "left").select("subreddit", "nearest")


def cluster_communities(comments: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find the connected components of the nearest-neighbour graph, labelling each with its minimum subreddit name."""
    nearest = materialize(
        find_nearest_communities(get_memberships(comments), block_size)
    )
    # Similarity is symmetric, so following "nearest" always ends at a pair of mutual nearest neighbours or at a
    # community with no neighbour. Rooting each pair at the name that sorts first turns every cluster into a tree.
    two_hop = salted_join(
        nearest, nearest.toDF("nearest", "back"), "nearest", "subreddit", "left"
    )
    is_root = "nearest is null or (back = subreddit and subreddit < nearest) as is_root"
    node_roots = find_roots(
        materialize(two_hop.selectExpr("subreddit as id", "nearest as parent", is_root))
    )
    clusters = node_roots.groupBy("root").agg(
        F.min("id").alias("cluster_name"), count("*").alias("cluster_size")
    )
    assignments = salted_join(
        node_roots, materialize(clusters), "root", "id"
    ).withColumnRenamed("id", "subreddit")
    return nearest.join(assignments, "subreddit").select(
        "subreddit", "nearest", "cluster_name", "cluster_size"
    )


def _count_shared_authors_by_tile(memberships: DataFrame, block_size: int) -> DataFrame:
    """Return partial counts ``n`` of shared authors per community index pair (``place``, ``other``), omitting zeros."""
    block = expr(f"place div {block_size:d} as block")
    author_blocks = materialize(
        memberships.groupBy("author", block).agg(collect_list("place").alias("places"))
    )
    tile_keys = ["block", "other_block"]
    block_pairs = author_blocks.join(
        author_blocks.toDF("author", "other_block", "others"), "author"
    )
    # Range partitioning keeps small tiles together and spreads the authors of a skewed tile across many tasks.
    block_pairs = (
        block_pairs.repartitionByRange(*tile_keys, "author")
        .sortWithinPartitions(tile_keys)
        .drop("author")
    )

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _split_batches_by_tile(batches):
            (left_ids, left), (right_ids, right) = _to_dense_matrix(
                chunk["places"]
            ), _to_dense_matrix(chunk["others"])
            counts = (left.T @ right).astype(np.int64)
            rows, columns = counts.nonzero()
            yield pa.record_batch(
                {
                    "place": left_ids[rows],
                    "other": right_ids[columns],
                    "n": counts[rows, columns],
                }
            )

    return block_pairs.mapInArrow(
        multiply_blocks, "place bigint, other bigint, n bigint"
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = np.column_stack([batch["block"], batch["other_block"]])
        is_start = np.diff(tiles, axis=0, prepend=-1).any(axis=1)
        is_start[::_AUTHORS_PER_MATMUL] = True
        starts = np.flatnonzero(is_start)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _to_dense_matrix(id_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct community indices and a binary row per author. float32 is exact for this few authors."""
    unique_ids, columns = np.unique(id_lists.flatten(), return_inverse=True)
    matrix = np.zeros((len(id_lists), len(unique_ids)), np.float32)
    matrix[np.repeat(np.arange(len(id_lists)), id_lists.value_lengths()), columns] = 1
    return unique_ids, matrix
