"""Search between two large vector sets using an inverted file (IVF) index over the candidates.

A query first probes its most promising cells. The k-th best score becomes its threshold, and it
then probes only the cells that can reach that threshold. Unless the index can be broadcast,
probes are shuffled to tiles. Small cells are packed together, so a query is shuffled once per pack
rather than once per cell. A tile pairs one shard of a pack with one block of its queries, which
spreads a large or frequently probed cell across many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    exists,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tasteloom.functions.draws import uniform_draw
from tasteloom.kernels.arrays import VectorBlock, as_array, as_matrix
from tasteloom.kernels.cells import (
    CellMap,
    CellMatcher,
    CellStats,
    CellSelector,
    ProbePlan,
    build_cell_matchers,
    select_cells,
    nearest_centers,
    pack_cells,
    group_probes_by_pack,
    probe_cells,
)
from tasteloom.kernels.shared import PortableBroadcast
from tasteloom.kernels.top_k import Matcher, Ranking, merge_top_k
from tasteloom.limits import Limits
from tasteloom.operators.groups import apply_to_tiles
from tasteloom.operators.ordering import top_k_per_group
from tasteloom.operators.search.scans import (
    build_match_schema,
    merge_matches,
    create_empty_matches,
    scan_candidates,
    scan_queries,
)
from tasteloom.operators.skew import lookup_join
from tasteloom.operators.vector_table import VectorTable
from tasteloom.session import materialize, create_small_df

# These limits bound all data collected or broadcast here, regardless of table size.
_MAX_CELLS = 8192
_SAMPLE_PER_CELL = 24
_CALIBRATION_QUERIES = 512

# For task sizing, one vector in a tile costs as much as this many regular rows.
_ROWS_PER_TILE_VECTOR = 10


class CellIndex:
    """An index that assigns each candidate to the cell with the nearest centroid.

    Among duplicate vectors only the lowest ids can be returned, so only those are indexed.
    Set ``keep_all_copies`` to index them all when some may be excluded at search time.
    """

    def __init__(
        self, candidates: VectorTable, ranking: Ranking, keep_all_copies: bool = False
    ):
        self._spark = candidates.rows.sparkSession
        self._limits = Limits.of(self._spark)
        self._tile_side = max(1, self._limits.task_rows // _ROWS_PER_TILE_VECTOR)
        self._ranking = ranking
        self._usable_ties = (
            math.inf if keep_all_copies else ranking.k + ranking.skip_self
        )

        df = candidates.rows
        if not keep_all_copies:
            df = _limit_duplicate_vectors(df, self._usable_ties)
        n_cells = min(_MAX_CELLS, math.isqrt(candidates.max_rows))
        sample = _sample(df, candidates.max_rows, n_cells * _SAMPLE_PER_CELL)
        points = (
            as_matrix(sample["features"])
            if len(sample)
            else np.zeros((1, candidates.rank))
        )
        cell_stats = CellStats.learn(points, n_cells)

        assigned = materialize(self._place(df, cell_stats))
        self._candidates = candidates.with_rows(assigned)
        self._map = PortableBroadcast(
            self._spark, _compute_cell_stats(assigned, cell_stats)
        )
        self._packs = pack_cells(self._map.value.sizes, self._tile_side)
        self._pack_sizes = np.bincount(self._packs, self._map.value.sizes)
        layout = [
            (c, p, self._pieces(self._pack_sizes[p])) for c, p in enumerate(self._packs)
        ]
        cells = create_small_df(self._spark, layout, "cell int, pack int, shards int")
        self._shards = cells.filter("cell = pack AND shards > 0").drop("cell")
        self._placed = assigned.join(broadcast(cells), "cell").select(
            "id", "features", "cell", "pack", _hash_salt("id", "shards").alias("shard")
        )

    def search(
        self,
        queries: VectorTable,
        exclusions: DataFrame | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return the top-k matches per query. The search is exact unless ``recall`` is below 1."""
        if not self._map.value.sizes.any():
            return create_empty_matches(queries, self._candidates)
        max_z_score = math.inf if recall == 1 else self._calibrate(queries, recall)
        ranking = self._ranking
        probe_plan = ProbePlan(self._ranking, max_z_score, self._usable_ties)
        if self._candidates.is_small:
            return scan_queries(
                queries, self._candidates, self._whole_matcher(probe_plan), exclusions
            )

        exclusion_sets = (
            None
            if exclusions is None
            else materialize(self._barred_per_shard(exclusions))
        )
        initial_matches = self._visit(
            queries, queries.rows, probe_plan.home, exclusion_sets
        )
        initial_matches = materialize(merge_matches(initial_matches, ranking))
        thresholds = initial_matches.filter(col("match_rank") == ranking.k).select(
            "query_id", "score"
        )
        with_thresholds = queries.rows.join(
            thresholds.toDF("id", "floor"), "id", "left"
        )
        remaining_matches = self._visit(
            queries, with_thresholds, probe_plan.further, exclusion_sets
        )
        return merge_matches(initial_matches.union(remaining_matches), ranking)

    def _whole_matcher(self, probe_plan: ProbePlan) -> CellMatcher:
        """Collect a small index into one matcher, so queries can be matched without a shuffle."""
        matchers = build_cell_matchers(self._placed.toArrow(), self._ranking)
        return CellMatcher(self._map.value, probe_plan, matchers)

    def _place(self, df: DataFrame, cell_stats: CellStats) -> DataFrame:
        centroids_bc = PortableBroadcast(self._spark, cell_stats.centers)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                vectors = as_matrix(batch["features"])
                cell_ids = nearest_centers(vectors, centroids_bc.value)
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        "features": batch["features"],
                        "cell": cell_ids.astype(np.int32),
                        "radius": np.linalg.norm(
                            vectors - centroids_bc.value[cell_ids], axis=1
                        ),
                        "length": np.linalg.norm(vectors, axis=1),
                    }
                )

        schema = f"{df.schema.toDDL()}, cell int, radius double, length double"
        return df.mapInArrow(assign_cells, schema)

    def _visit(
        self,
        queries: VectorTable,
        df: DataFrame,
        selector: CellSelector,
        exclusion_sets: DataFrame | None,
    ) -> DataFrame:
        """Route each query to its selected cells and rank the candidates in each tile."""
        routes = materialize(self._route(df, queries.max_rows, selector))
        probes = routes.select(*df.columns, inline("stops"))
        probe_counts = probes.groupBy("pack").count().collect()
        block_counts = [(pack, self._pieces(count)) for pack, count in probe_counts]
        block_counts = broadcast(
            create_small_df(self._spark, block_counts, "pack int, blocks int")
        )

        probes = (
            probes.join(block_counts, "pack")
            .join(broadcast(self._shards), "pack")
            .withColumns(
                {"block": _hash_salt("id", "blocks"), "shard": _explode_salts("shards")}
            )
            .drop("blocks", "shards")
        )
        if exclusion_sets is not None:
            probes = probes.join(exclusion_sets, ["id", "pack", "shard"], "left")
        candidates = self._placed.join(block_counts, "pack").withColumn(
            "block", _explode_salts("blocks")
        )

        ranking = self._ranking
        tile_keys = ["pack", "shard", "block"]

        def rank_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            results = [
                Matcher(VectorBlock(tile_candidates[:1]), ranking).match(
                    tile_queries[:0]
                )
            ]
            cells = tile_queries["cells"].combine_chunks()
            matchers = build_cell_matchers(tile_candidates, ranking)
            for matches in probe_cells(
                tile_queries.drop_columns("cells"), cells, matchers
            ):
                results.append(matches)
                if sum(map(len, results)) > 2 * ranking.k * len(tile_queries):
                    results = [merge_top_k(results, ranking)]
            return pa.table(merge_top_k(results, ranking))

        n_probes = sum(
            count * self._pieces(self._pack_sizes[pack]) for pack, count in probe_counts
        )
        n_vectors = n_probes + self._candidates.max_rows
        n_tasks = self._limits.tasks_for(n_vectors, _ROWS_PER_TILE_VECTOR)
        schema = build_match_schema(queries, self._candidates)
        return apply_to_tiles(probes, candidates, tile_keys, n_tasks, rank_tile, schema)

    def _route(self, df: DataFrame, n_rows: int, selector: CellSelector) -> DataFrame:
        cell_map_bc, packs = self._map, self._packs

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                probes = group_probes_by_pack(
                    select_cells(cell_map_bc.value, batch, selector), packs
                )
                yield batch.append_column("stops", probes)

        repartitioned = df.repartition(
            self._limits.tasks_for(n_rows, _ROWS_PER_TILE_VECTOR), "id"
        )
        probes_ddl = "stops array<struct<pack: int, cells: array<int>>>"
        return repartitioned.mapInArrow(
            route_queries, f"{df.schema.toDDL()}, {probes_ddl}"
        )

    def _barred_per_shard(self, exclusions: DataFrame) -> DataFrame:
        """Group each query's excluded ids by shard, so no set is larger than a shard."""
        candidate_shards = self._placed.select(
            col("id").alias("match_id"), "pack", "shard"
        )
        return (
            lookup_join(
                exclusions,
                candidate_shards,
                "match_id",
                table_bytes=self._candidates.n_bytes,
            )
            .groupBy(col("query_id").alias("id"), "pack", "shard")
            .agg(collect_set("match_id").alias("barred"))
        )

    def _calibrate(self, queries: VectorTable, recall: float) -> float:
        """Estimate the z-score cutoff that achieves the target ``recall`` on a sample of queries.

        The estimate is conservative: search-time thresholds never exceed the true k-th scores used here.
        """
        nonzero = queries.rows.filter(exists("features", lambda value: value != 0))
        sample = VectorBlock(_sample(nonzero, nonzero.count(), _CALIBRATION_QUERIES))
        sample_bc = PortableBroadcast(self._spark, sample)
        exact_matches = scan_candidates(
            sample_bc, queries, self._candidates, self._ranking
        )
        candidate_cells = self._placed.select(col("id").alias("match_id"), "cell")
        matches = candidate_cells.join(broadcast(exact_matches), "match_id").toArrow()
        if not len(matches):
            return math.inf

        query_idx = sample.locate(matches["query_id"])
        cell_ids = as_array(matches["cell"])
        thresholds = np.full(len(sample.ids), np.inf)
        np.minimum.at(thresholds, query_idx, as_array(matches["score"]))
        mean, stddev = self._map.value.shapes.score_moments(sample.matrix)
        score_gap = thresholds[query_idx] - mean[query_idx, cell_ids]
        stddev = stddev[query_idx, cell_ids]
        z_scores = np.full(len(cell_ids), np.inf)
        np.divide(score_gap, stddev, out=z_scores, where=stddev > 0)
        return float(np.quantile(z_scores, recall, method="higher")) + 1e-6

    def _pieces(self, n_vectors: int) -> int:
        return math.ceil(n_vectors / self._tile_side)


def _limit_duplicate_vectors(df: DataFrame, max_copies: int) -> DataFrame:
    """Keep the lowest ``max_copies`` ids per distinct vector, keyed by a 128-bit hash for fast sorting."""
    digest = {"high": xxhash64("features"), "low": xxhash64(lit(1), "features")}
    ranked = top_k_per_group(
        df.withColumns(digest), list(digest), ["id"], max_copies, "copy"
    )
    return ranked.select(*df.columns)


def _sample(df: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Collect a deterministic, randomly ordered sample to tune the index. All rows are still searched."""
    random_value = uniform_draw("sample", "id")
    return (
        df.filter(random_value * n_rows < 2 * size)
        .orderBy(random_value)
        .limit(size)
        .toArrow()
    )


def _compute_cell_stats(assigned: DataFrame, cell_stats: CellStats) -> CellMap:
    aggregates = (
        assigned.groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            F.max("radius").alias("radius"),
            F.max("length").alias("length"),
            F.min("id").alias("lowest_id"),
        )
        .toArrow()
    )

    def index_by_cell(values: pa.ChunkedArray) -> np.ndarray:
        return np.bincount(
            as_array(aggregates["cell"]), as_array(values), len(cell_stats.centers)
        )

    id_ranks = pc.subtract(pc.rank(aggregates["lowest_id"]), 1)
    return CellMap(
        cell_stats,
        *map(
            index_by_cell,
            (aggregates["size"], aggregates["radius"], aggregates["length"], id_ranks),
        ),
    )


def _hash_salt(key: str, n_salts_col: str) -> Column:
    return pmod(xxhash64(key), n_salts_col).cast("int")


def _explode_salts(n_salts_col: str) -> Column:
    return explode(sequence(lit(0), col(n_salts_col) - 1))
