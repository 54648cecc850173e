"""Approximate maximum inner product search using a permutation index.

Amato and Savino, "Approximate Similarity Search in Metric Spaces using Inverted Files", 2008.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from creditloom.llm.arrays import (
    binary_array,
    flatten_bytes,
    list_array,
    sizes_to_offsets,
    concat_ranges,
)
from creditloom.llm.corpus import bounded_sample, materialize, get_shuffle_partitions
from creditloom.llm.pivot_regions import PivotRegions
from creditloom.sources.tables import save_table
from creditloom.storage.folders import read_json
from creditloom.storage.scratch import create_scratch_folder, scratch_scope

PIVOTS = 1024
SIGNATURE_PIVOTS = 64
FIT_ROWS = 4096

# Each task searches one shard (about SHARD_ROWS vectors) for one block of BLOCK_QUERIES queries.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 8192

# The first reranking round covers FIRST_ROUND * k + FIRST_ROUND_EXTRA candidate clusters.
FIRST_ROUND, FIRST_ROUND_EXTRA = 8, 256

# Rows sharing this many nearest pivots form a cluster, as duplicates and near-duplicates tend to.
FAMILY_PIVOTS = 2

# The first probe round covers FIRST_TRIP regions. Each query tracks at least MIN_WATCHED
# neighbours, because a smaller set could stay unchanged by chance and stop the search too early.
FIRST_TRIP, MIN_WATCHED = 8, 20

_VECTORS_AT_ONCE = 1024
_FOUND = "query_id long, vec_ids array<long>, scores array<double>"


@dataclass(frozen=True)
class PermutationIndex:
    """Indexed vectors, each with a ``signature`` of its nearest pivots (``cell`` is the first)."""

    pivots: np.ndarray
    signature_pivots: int
    regions: PivotRegions
    rows: DataFrame

    @property
    def shards(self) -> int:
        """Total number of shards across all regions."""
        return int(self.regions.shards.sum())

    def save(self, path: str) -> None:
        """Write the index as a Parquet table, with pivots and regions in ``_index.json``."""
        metadata = {
            "pivots": self.pivots.tolist(),
            "signature_pivots": self.signature_pivots,
            "regions": {
                name: values.tolist() for name, values in self.regions._asdict().items()
            },
        }
        save_table(self.rows, path, index=metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PermutationIndex":
        """Load an index written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/_index.json")
        rows = spark.read.parquet(path)
        regions = PivotRegions(
            **{name: np.array(values) for name, values in metadata["regions"].items()}
        )
        return cls(
            np.array(metadata["pivots"]), metadata["signature_pivots"], regions, rows
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id, embedding`` for the rows that can be indexed or used as queries.

    A valid row has a non-null id and a non-zero vector with only finite components. Valid rows
    are deduplicated by id, keeping the lexicographically greatest vector.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.max("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame,
    pivots: int = PIVOTS,
    signature_pivots: int = SIGNATURE_PIVOTS,
    fit_rows: int = FIT_ROWS,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index the output of :func:`filter_valid_vectors`, sampling up to ``fit_rows`` rows for pivots.

    Rows are assigned to a region by nearest pivot and to a shard within it by id, so a skewed
    region of similar vectors is spread over as many shards as it needs. Shorter vectors are
    treated as zero-padded.
    """
    if not 0 < signature_pivots <= pivots <= 2**16:
        raise ValueError("need 0 < signature_pivots <= pivots <= 65,536")
    result_folder = create_scratch_folder(vectors.sparkSession)
    with scratch_scope():
        valid_df = materialize(filter_valid_vectors(vectors))
        sample = (
            bounded_sample(valid_df, "vec_id", fit_rows).toArrow().sort_by("vec_id")
        )
        pivot_vectors = _sample_pivots(_to_padded_matrix(sample["embedding"]), pivots)
        signatures_df = valid_df.withColumn(
            "signed", _compute_signature(pivot_vectors, signature_pivots)
        )
        rows = materialize(
            signatures_df.select("vec_id", "embedding", "signed.*"), result_folder
        )
    cell_stats = rows.groupBy("cell").agg(
        F.count("*").alias("rows"), F.max("norm").alias("norm")
    )
    regions = PivotRegions.of(cell_stats.toArrow(), shard_rows)
    return PermutationIndex(pivot_vectors, signature_pivots, regions, rows)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    block_queries: int = BLOCK_QUERIES,
    exhaustive: bool = False,
) -> DataFrame:
    """Return the top ``k`` matches found for each valid query as ``query_id, rank, vec_id, score``.

    ``score`` is the exact inner product in double precision, and ties go to the smaller id. The row
    with the query's own id is excluded. If there are at most ``k`` other rows, all are returned.

    Each shard builds an inverted index with one posting list per pivot, and the lists for a query's
    pivots give its footrule distance to every row. Rows are reranked in that order, in rounds that
    double in size until one no longer improves the result. Regions are probed the same way, in
    priority order, with one Spark job per probe round for all queries. The number of candidates is
    therefore adaptive: a query in a dense area stops early, while a hard one may scan the whole
    index. An ``exhaustive`` search always scans the whole index and is exact.

    A cluster of duplicates or near-duplicates counts as one candidate, so it cannot crowd out
    lower-ranked rows regardless of its size.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    tracked_k = max(k, MIN_WATCHED)
    num_regions = len(index.regions.starts)
    top_k_df = spark.createDataFrame(
        [], "query_id long, rank int, vec_id long, score double, trip int"
    )
    pending_df = filter_valid_vectors(queries)
    probe_range = slice(0, num_regions if exhaustive else FIRST_TRIP)
    result_folder = create_scratch_folder(spark)
    with scratch_scope():
        while probe_range.start < num_regions:
            routed = materialize(
                pending_df.withColumn(
                    "regions", _select_probe_regions(index, probe_range)
                )
            )
            if routed.isEmpty():
                break
            candidates_df = _visit(index, routed, tracked_k, block_queries, exhaustive)
            candidates_df = candidates_df.withColumn(
                "trip", F.lit(probe_range.start)
            ).unionByName(top_k_df.drop("rank"))
            top_k_df = materialize(_select_top_k(candidates_df, tracked_k))
            improved_df = top_k_df.filter(
                F.col("trip") == probe_range.start
            ).selectExpr("query_id AS vec_id")
            pending_df = routed.join(improved_df, "vec_id", "left_semi")
            probe_range = slice(probe_range.stop, 2 * probe_range.stop)
        result_df = top_k_df.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )
        return materialize(result_df, result_folder)


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int) -> float:
    """Return recall@k of :func:`search` against exact search, or 1 if there are no neighbours."""
    approx_df = search(index, queries, k)
    exact_df = search(index, queries, k, exhaustive=True)
    join_keys = ["query_id", "vec_id"]
    hits_df = exact_df.select(join_keys).join(
        approx_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    recall = hits_df.select(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
    return 1.0 if recall is None else recall


def _select_probe_regions(index: PermutationIndex, probe_range: slice) -> Column:
    """Return the ``probe_range`` slice of each query's regions, in priority order."""
    pivots, regions = index.pivots, index.regions

    def route_queries(vectors: pa.Array) -> pa.Array:
        cosine_batches = _iter_cosine_similarities(_to_padded_matrix(vectors), pivots)
        region_ids = np.vstack(
            [
                regions.routes(batch, pivots.shape[1])[:, probe_range].copy()
                for batch in cosine_batches
            ]
        )
        return list_array(
            region_ids.ravel(), np.arange(0, region_ids.size + 1, region_ids.shape[1])
        )

    return F.arrow_udf(route_queries, "array<long>")("embedding")


def _visit(
    index: PermutationIndex,
    routed: DataFrame,
    k: int,
    block_queries: int,
    exhaustive: bool,
) -> DataFrame:
    """Return ``query_id, vec_id, score`` for the top ``k`` rows per shard in a query's ``regions``.

    A region's queries are hashed into blocks, and each block is cogrouped with each of its shards.
    Regions without queries are not shuffled. The broadcast table has at most one row per pivot.
    """
    spark = routed.sparkSession
    regions = index.regions
    probes_df = routed.select(
        "vec_id", "embedding", F.explode("regions").alias("region")
    )
    query_counts = probes_df.groupBy("region").count().toArrow()
    probed_regions = query_counts["region"].to_numpy()
    block_counts = np.zeros_like(regions.shards)
    cores_per_shard = (
        spark.sparkContext.defaultParallelism / regions.shards[probed_regions].sum()
    )
    block_counts[probed_regions] = np.ceil(
        np.maximum(query_counts["count"].to_numpy() / block_queries, cores_per_shard)
    )
    cell_regions = regions.of_cells()
    columns = [
        regions.cells,
        cell_regions,
        regions.shards[cell_regions],
        block_counts[cell_regions],
    ]
    plan_df = spark.createDataFrame(
        pa.table(columns, ["cell", "region", "shards", "blocks"])
    )
    plan_df = plan_df.filter(F.col("blocks") > 0)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(count_col)), count_col)

    def group_by_task(
        df: DataFrame, shard: Column, block: Column, *extra_cols: str
    ) -> GroupedData:
        keyed_df = df.select(
            "region", shard.alias("shard"), block.alias("block"), "vec_id", *extra_cols
        )
        # This stage is compute-heavy, so repartition explicitly to stop AQE coalescing by size.
        group_keys = ["region", "shard", "block"]
        return keyed_df.repartition(get_shuffle_partitions(spark), *group_keys).groupBy(
            *group_keys
        )

    pivots = index.pivots
    length = index.signature_pivots

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        initial_budget = (
            len(shard) if exhaustive else FIRST_ROUND * k + FIRST_ROUND_EXTRA
        )
        return _search_shard(block, shard, pivots, length, k, initial_budget)

    queries_df = probes_df.join(F.broadcast(plan_df.drop("cell").distinct()), "region")
    indexed_df = index.rows.join(F.broadcast(plan_df), "cell")
    cogrouped = group_by_task(
        queries_df, explode_buckets("shards"), hash_bucket("blocks"), "embedding"
    ).cogroup(
        group_by_task(
            indexed_df,
            hash_bucket("shards"),
            explode_buckets("blocks"),
            "embedding",
            "signature",
        )
    )
    return cogrouped.applyInArrow(search_shard, _FOUND).select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _sample_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Sample unit-length pivots, adding random noise so that no two are identical."""
    rng = np.random.default_rng(0)
    noise = _l2_normalize(rng.standard_normal((num_pivots, sample.shape[1])))
    if not len(sample):
        return noise
    return _l2_normalize(
        _l2_normalize(sample)[np.resize(rng.permutation(len(sample)), num_pivots)]
        + 0.7 * noise
    )


def _compute_signature(pivots: np.ndarray, length: int) -> Column:
    def compute_batch_signatures(vectors: pa.Array) -> pa.Array:
        matrix = _to_padded_matrix(vectors)
        signatures = _find_nearest_pivots(matrix, pivots, length)
        packed = binary_array(
            signatures.ravel(), np.arange(0, signatures.size + 1, length)
        )
        columns = [packed, signatures[:, 0].astype(np.int32), _l2_norms(matrix)]
        return pa.StructArray.from_arrays(columns, ["signature", "cell", "norm"])

    return F.arrow_udf(
        compute_batch_signatures, "signature binary, cell int, norm double"
    )("embedding")


def _iter_cosine_similarities(
    vectors: np.ndarray, pivots: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield cosine similarities to all pivots, one batch of vectors at a time."""
    dim = min(vectors.shape[1], pivots.shape[1])
    for start in range(0, len(vectors), _VECTORS_AT_ONCE):
        yield _l2_normalize(vectors[start : start + _VECTORS_AT_ONCE])[
            :, :dim
        ] @ pivots[:, :dim].T


def _find_nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray, length: int
) -> np.ndarray:
    signatures = [np.empty((0, length), "<u2")]
    for cosines in _iter_cosine_similarities(vectors, pivots):
        nearest = np.argpartition(-cosines, length - 1)[:, :length]
        order = np.argsort(-np.take_along_axis(cosines, nearest, 1), kind="stable")
        signatures.append(np.take_along_axis(nearest, order, 1).astype("<u2"))
    return np.vstack(signatures)


class _InvertedIndex:
    """Maps each pivot to the rows whose signature contains it, along with its position."""

    def __init__(self, signatures: np.ndarray, pivots: int) -> None:
        self._size, self._length = signatures.shape
        order = np.argsort(signatures.ravel(), kind="stable")
        self._rows, self._positions = np.divmod(order, self._length)
        self._counts = np.bincount(signatures.ravel(), minlength=pivots)
        self._starts = sizes_to_offsets(self._counts)

    def footrule(self, signature: np.ndarray) -> np.ndarray:
        """Return Spearman's footrule distance to each row, normalized to [0, 1].

        A pivot missing from a signature is ranked just past its end. Starting from the maximum
        distance, each shared pivot then subtracts twice its smaller distance from that end.
        """
        counts = self._counts[signature]
        postings = concat_ranges(self._starts[signature], counts)
        max_positions = np.maximum(
            self._positions[postings], np.repeat(np.arange(self._length), counts)
        )
        overlap = 2 * np.bincount(
            self._rows[postings], self._length - max_positions, self._size
        )
        return 1 - overlap / (self._length * (self._length + 1))


def _search_shard(
    block: pa.Table,
    shard: pa.Table,
    pivots: np.ndarray,
    length: int,
    k: int,
    initial_budget: int,
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["embedding"])
    signatures = flatten_bytes(shard["signature"])[0].view("<u2").reshape(-1, length)
    # Only the first k + 1 duplicates can rank: ties go to the smaller id, and one may be the query.
    is_candidate = _count_prior_duplicates(vectors) <= k
    ids = ids[is_candidate]
    vectors = vectors[is_candidate]
    signatures = signatures[is_candidate]
    inverted_index = _InvertedIndex(signatures, len(pivots))
    norms = _l2_norms(vectors)
    weights = _compute_cluster_weights(signatures)
    queries = _to_padded_matrix(block["embedding"])
    dim = min(queries.shape[1], vectors.shape[1])

    result_ids = [ids[:0]]
    result_scores = [np.empty(0)]
    for query_id, query, signature in zip(
        block["vec_id"].to_numpy(),
        queries,
        _find_nearest_pivots(queries, pivots, length),
    ):
        # Signatures only encode direction. The square root of their similarity approximates cosine.
        order = _argsort_descending(
            norms * np.sqrt(1 - inverted_index.footrule(signature))
        )
        order = order[ids[order] != query_id]
        rows, scores = _rerank(
            order, weights, vectors[:, :dim], query[:dim], k, initial_budget
        )
        result_ids.append(ids[rows])
        result_scores.append(scores)
    offsets = np.cumsum([len(chunk) for chunk in result_ids])
    list_columns = [
        list_array(np.concatenate(chunks), offsets)
        for chunks in (result_ids, result_scores)
    ]
    return pa.table([block["vec_id"], *list_columns], ["query_id", "vec_ids", "scores"])


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Return, for each row, the number of earlier rows with an identical vector."""
    keys = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, groups, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    prior_counts = np.empty(len(vectors), np.int64)
    prior_counts[np.argsort(groups, kind="stable")] = concat_ranges(0, sizes)
    return prior_counts


def _compute_cluster_weights(signatures: np.ndarray) -> np.ndarray:
    """Weight each row by the inverse of its cluster's size."""
    cluster_keys = np.sort(signatures[:, :FAMILY_PIVOTS])
    _, cluster_ids, sizes = np.unique(
        cluster_keys, axis=0, return_inverse=True, return_counts=True
    )
    return 1 / sizes[cluster_ids.ravel()]


def _argsort_descending(scores: np.ndarray) -> np.ndarray:
    """Argsort by descending score. 16-bit quantization is enough and sorts in linear time."""
    quantized = (scores / (scores.max(initial=0) or 1) * 0xFFFF).astype(np.uint16)
    return np.argsort(~quantized, kind="stable")


def _rerank(
    order: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
    query: np.ndarray,
    k: int,
    initial_budget: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` rows and their scores, stopping once a round leaves them unchanged."""
    best_rows, scores = order[:0], np.empty(0)
    start = 0
    budget = initial_budget
    cumulative_weights = np.cumsum(weights[order])
    while start < len(order):
        end = np.searchsorted(cumulative_weights, budget, side="right")
        new_rows = order[start:end]
        num_previous = len(best_rows)
        # einsum gives identical vectors identical scores, which matmul does not guarantee.
        products = np.einsum("ij,j->i", vectors[new_rows], query)
        rows = np.append(best_rows, new_rows)
        scores = np.append(scores, products)
        top_indices = np.flatnonzero(~(scores < np.sort(scores)[-min(k, len(scores))]))
        top_indices = top_indices[
            np.lexsort((rows[top_indices], -scores[top_indices]))[:k]
        ]
        best_rows = rows[top_indices]
        scores = scores[top_indices]
        if top_indices.max() < num_previous:
            break
        start, budget = end, 2 * budget
    return best_rows, scores


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to a float64 matrix, right-padding shorter ones with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(np.abs(vectors), axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
