"""Exact top-k search by inner product over a sharded M-tree index.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
Each shard becomes an M-tree, stored as one row per page. Queries are partitioned into blocks, each
task searches one shard for one block, and the top matches from all shards are merged.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.mtree import MTree, Page
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.storage.scratch import materialize

# Target number of vector components per shard or query block, which bounds task memory.
COMPONENTS_PER_TASK = 2**22

_PAGES_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "page": pa.int32(),
        "sphere": pa.float64(),
        "is_leaf": pa.bool_(),
        "targets": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.int64()),
        "radii": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
    }
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null, non-finite or overflows a long."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < 2.0**63),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    page_size: int = 256,
    task_components: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Index integer vectors by their integer ids. The pages can be stored and searched many times.

    Rows with a null id, vector or component are dropped. Duplicate ids are indexed once, keeping
    the maximum vector. Shorter vectors are zero-padded.
    """

    def build_shard_pages(shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("id")
        vectors = _to_matrix(
            shard_rows["vector"],
            pc.max(pc.list_value_length(shard_rows["vector"])).as_py(),
        )
        tree = MTree.build(shard_rows["id"].to_numpy(), vectors, page_size)
        shard_fields = {"shard": shard_rows["part"][0].as_py(), "sphere": tree.sphere}
        pages = (
            page._replace(vectors=page.vectors.ravel())._asdict() for page in tree.pages
        )
        return pa.Table.from_pylist(
            [
                shard_fields | page | {"page": page_id}
                for page_id, page in enumerate(pages)
            ],
            _PAGES_SCHEMA,
        )

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitioned, n_shards = _partition_vectors(
        df, id_col, vector_col, task_components, at_least=parallelism
    )
    return (
        partitioned.repartitionById(n_shards, "part")
        .groupBy("part")
        .applyInArrow(build_shard_pages, from_arrow_schema(_PAGES_SCHEMA))
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    count: int,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    skip_own_id: bool = True,
    task_components: int = COMPONENTS_PER_TASK,
) -> DataFrame:
    """Return each query's top `count` matches by inner product: `query_id`, 1-based `rank`, match id, `score`.

    Ties are broken by the smaller id. Queries are filtered and deduplicated as in `build_index`. With
    `skip_own_id`, the indexed row with the same id as the query is excluded. `index` is read twice,
    so it should be materialized.
    """
    n_shards = index.agg(F.coalesce(F.max("shard"), F.lit(0)) + 1).first()[0]
    partitioned_queries, n_blocks = _partition_vectors(
        queries, id_col, vector_col, task_components
    )
    replicated_pages = index.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    replicated_queries = partitioned_queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn("tile", F.col("shard") * n_blocks + F.col("part"))
        return tiled.repartitionById(n_shards * n_blocks, "tile").groupBy("tile")

    tiles = group_by_tile(replicated_pages).cogroup(group_by_tile(replicated_queries))
    matches = tiles.applyInArrow(
        _make_partition_search(count + skip_own_id), from_arrow_schema(_MATCHES_SCHEMA)
    )
    if skip_own_id:
        matches = matches.where("id != query_id")
    top_matches = get_top_n_per_key(
        matches, ["query_id"], [F.desc("score"), "id"], count
    )
    return top_matches.select(
        "query_id", F.col("position").alias("rank"), F.col("id").alias(id_col), "score"
    )


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, task_components: int, at_least: int = 1
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows as `id`, `vector` and hash partition `part`, and the partition count."""
    valid_rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid_rows = valid_rows.where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    valid_rows = materialize(
        valid_rows.groupBy("id").agg(F.max("vector").alias("vector"))
    )
    n_components = valid_rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
    n_partitions = max(ceil(n_components / task_components), at_least)
    return (
        valid_rows.withColumn(
            "part", F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def _make_partition_search(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(pages: pa.Table, queries: pa.Table) -> pa.Table:
        if not pages.num_rows or not queries.num_rows:
            return _MATCHES_SCHEMA.empty_table()
        tree = _deserialize_tree(pages.sort_by("page"))
        results = [
            tree.search(query, count)
            for query in _to_matrix(queries["vector"], tree.pages[0].vectors.shape[1])
        ]
        ids, scores, _ = zip(*results)
        query_ids = np.repeat(
            queries["id"].to_numpy(), [len(match_ids) for match_ids in ids]
        )
        return pa.table(
            [query_ids, np.concatenate(ids), np.concatenate(scores)], _MATCHES_SCHEMA
        )

    return search


def _deserialize_tree(page_rows: pa.Table) -> MTree:
    pages = []
    for is_leaf, *list_fields in zip(*(page_rows[name] for name in Page._fields)):
        page = Page(
            is_leaf.as_py(), *(field.values.to_numpy() for field in list_fields)
        )
        pages.append(page._replace(vectors=page.vectors.reshape(len(page.targets), -1)))
    return MTree(pages, page_rows["sphere"][0].as_py())


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to `width` components.

    Truncation is safe because the dropped components would only be multiplied by zero.
    """
    vectors = pc.list_slice(vectors, 0, max(width, 1))
    matrix = np.zeros((len(vectors), max(width, 1)), np.int64)
    value_mask = (
        np.arange(matrix.shape[1]) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
