"""Near-duplicate embedding detection with NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest neighbours so far, seeded from a few random-hyperplane LSH
tables. Each iteration compares a vector's neighbours and reverse neighbours with each other, since
a neighbour's neighbour is likely a neighbour. A link is a neighbour at or above the threshold, and
a list that fills up with links is enlarged so that the search can continue. After convergence,
recall is audited against brute force on a sample of each label. A label with low recall, or too
few links to estimate it, gets more hash tables and another round of NN-descent.

Neighbour lists are capped in length, so a large cluster never produces a row for every pair. If a
vector's list overflows, its links are counted against its whole component, tile by tile.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.numbers import floor_div, is_finite, deterministic_randint
from reelrank.llm.components import connected_components
from reelrank.llm.cosines import NO_MIN_COSINE, NeighbourSearch
from reelrank.llm.tiles import TileKernel, assign_covering_tiles, map_tiles
from reelrank.operators.ranking import top_k
from reelrank.operators.skew import salted_join
from reelrank.session import materialize, materialize_as_parquet

_EDGE_SCHEMA = "id long, other long, cosine double"
_LINK_COUNT_SCHEMA = "scope long, id long, links long"

# Neighbourhoods per task. A vector is shuffled once per block, however many of them contain it.
_POOLS_PER_BLOCK = 4_096

# Multiplier for the number of hash tables when a label misses its recall target.
_TABLE_GROWTH = 4


class RecallError(RuntimeError):
    """Raised when the audited recall is below the required minimum."""


class _NNDescent:
    """NN-descent on materialized, distinct `points`.

    `points` has columns (id, scope, scope_size, vector, copies, audited). A graph has columns
    (id, other, cosine, fresh), where `fresh` marks edges added in the latest iteration.
    """

    def __init__(self, points: DataFrame, search: NeighbourSearch):
        self.points, self.search = points, search
        self.is_link = F.col("cosine") >= search.threshold

    def _room(self, n_links: Column) -> Column:
        step = self.search.neighbours
        return F.least(
            step * (floor_div(n_links, step) + 1), F.lit(self.search.max_neighbours)
        )

    def _compare(
        self, members: DataFrame, kernel: TileKernel, schema: str
    ) -> DataFrame:
        """Run `kernel` on `members` (pool, id, asks), comparing each `asks` row with its pool."""
        tiles = assign_covering_tiles(
            members.withColumn("load", F.lit(1 / self.search.tile_size))
        )
        with_vectors = tiles.join(
            self.points.select("id", "scope", "vector", "copies"), "id"
        )
        return map_tiles(with_vectors, ["scope", "pool", "tile"], kernel, schema)

    def _count_links(self, members: DataFrame) -> DataFrame:
        counts = self._compare(
            members.toDF("pool", "id", "asks"),
            self.search.count_links,
            _LINK_COUNT_SCHEMA,
        )
        return counts.groupBy("scope", "id").agg(F.sum("links").alias("links"))

    def from_cells(
        self, points: DataFrame, first_table: int, min_cosine: float
    ) -> DataFrame:
        """Materialize candidate edges from hash tables `first_table` to each point's `tables`."""
        cells = points.mapInArrow(
            partial(self.search.cells, first_table), "pool long, id long"
        )
        members = materialize(cells).withColumns(
            {"asks": F.lit(True), "floor": F.lit(min_cosine)}
        )
        return materialize(self._compare(members, self.search.join_cells, _EDGE_SCHEMA))

    def from_neighbours(self, graph: DataFrame) -> DataFrame:
        """Generate candidate edges from every neighbourhood that has changed."""
        search = self.search
        reversed_graph = graph.toDF("other", "id", "cosine", "fresh")
        reverse_neighbours = top_k(
            reversed_graph, search.neighbours, [F.desc("cosine"), "other"], ["id"]
        )
        bidirectional = graph.unionByName(reverse_neighbours.drop("rank"))
        members = (
            bidirectional.select(
                F.col("id").alias("pool"), F.col("other").alias("id"), "fresh"
            )
            .repartition("pool")
            .groupBy("pool", "id")
            .agg(F.max("fresh").alias("fresh"))
            .withColumn("changed", F.max("fresh").over(Window.partitionBy("pool")))
            .filter("changed")
        )
        is_full = F.count("*") >= self._room(F.count_if(self.is_link))
        min_cosines = graph.groupBy("id").agg(
            F.when(is_full, F.min("cosine")).alias("floor")
        )
        block = deterministic_randint(
            F.ceil(F.col("scope_size") / _POOLS_PER_BLOCK), 0, "pool"
        ).alias("block")
        return (
            members.join(self.points.select("id", "scope_size"), "id")
            .groupBy("id", block)
            .agg(F.collect_list(F.struct("pool", "fresh")).alias("pools"))
            .join(self.points.select("id", "scope", "vector"), "id")
            .join(min_cosines, "id", "left")
            .fillna({"floor": NO_MIN_COSINE})
            .groupBy("scope", "block")
            .applyInArrow(lambda rows: search.join_neighbourhoods(rows), _EDGE_SCHEMA)
        )

    def updated(self, graph: DataFrame | None, candidates: DataFrame) -> DataFrame:
        """Merge `candidates` into `graph` and materialize it, breaking ties by the smaller id."""
        edges = candidates.filter(F.isnotnull("cosine")).withColumn(
            "fresh", F.lit(True)
        )
        if graph is not None:
            edges = edges.union(graph.withColumn("fresh", F.lit(False)))
        pairs = edges.repartition("id").groupBy("id", "other")
        id_window = Window.partitionBy("id")
        merged = pairs.agg(
            F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh")
        )
        rank = F.row_number().over(id_window.orderBy(F.desc("cosine"), "other"))
        within_capacity = rank <= self._room(F.count_if(self.is_link).over(id_window))
        return materialize_as_parquet(
            merged.withColumn("fits", within_capacity).filter("fits").drop("fits")
        )

    def descend(self, graph: DataFrame) -> DataFrame:
        """Iterate NN-descent until the neighbour lists converge and gain few new links."""
        prev_n_links = graph.filter(self.is_link).count()
        while True:
            graph = self.updated(graph, self.from_neighbours(graph))
            counts = F.count("*"), F.count_if("fresh"), F.count_if(self.is_link)
            n_edges, n_fresh, n_links = graph.agg(*counts).first()
            is_stable = n_fresh <= self.search.settled * n_edges
            if is_stable and prev_n_links >= self.search.target_recall * n_links:
                return graph
            prev_n_links = n_links

    def listed_links(self, graph: DataFrame) -> DataFrame:
        """Return the distinct undirected links in `graph` as (id, other)."""
        endpoints = [
            F.greatest("id", "other").alias("id"),
            F.least("id", "other").alias("other"),
        ]
        return graph.filter(self.is_link).select(*endpoints).distinct()

    def degrees(self, graph: DataFrame, components: DataFrame) -> DataFrame:
        """Materialize (id, found), the number of rows each linked point was found to link to."""
        links = self.listed_links(graph)
        copies = self.points.select(F.col("id").alias("other"), "copies")
        neighbours = (
            links.union(links.select("other", "id")).join(copies, "other").groupBy("id")
        )
        overflows = (F.count("*") >= self.search.max_neighbours).alias("overflows")
        graph_degrees = materialize(
            neighbours.agg(F.sum("copies").alias("found"), overflows)
        )
        if graph_degrees.filter("overflows").isEmpty():
            return graph_degrees.drop("overflows")
        members = graph_degrees.join(components, "id").select(
            "component", "id", "overflows"
        )
        overflow_components = materialize(
            members.filter("overflows").select("component").distinct()
        )
        overflow_degrees = self._count_links(
            salted_join(members, overflow_components, "component")
        ).drop("scope")
        return materialize(
            graph_degrees.filter("NOT overflows")
            .drop("overflows")
            .union(overflow_degrees)
        )

    def audit(
        self, scopes: DataFrame, ground_truth: DataFrame, degrees: DataFrame
    ) -> DataFrame:
        """Add `n_audited`, the count of audited points with links, and `recall` to `scopes`."""
        point_recall = F.least(F.zeroifnull("found") / F.col("links"), F.lit(1.0))
        by_scope = ground_truth.join(degrees, "id", "left").groupBy("scope")
        metrics = by_scope.agg(
            F.avg(point_recall).alias("recall"), F.count("*").alias("n_audited")
        )
        return materialize(
            scopes.join(metrics, "scope", "left").fillna({"n_audited": 0})
        )

    def run(self, scopes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the graph's links, (id, found, component) per linked point, and the last audit."""
        search = self.search
        n_tables = self.search.seed_tables
        ground_truth = materialize(
            self._count_links(self.points.select("scope", "id", "audited"))
        )
        candidates = self.from_cells(
            self.points.withColumn("tables", F.lit(n_tables)), 0, NO_MIN_COSINE
        )
        graph = None
        components = candidates.select("id", "other").limit(0)
        while True:
            graph = self.descend(self.updated(graph, candidates))
            component_edges = (
                candidates.filter(F.isnull("cosine")).drop("cosine").union(components)
            )
            components = connected_components(
                component_edges.distinct().union(self.listed_links(graph))
            )
            degrees = self.degrees(graph, components)
            audit = self.audit(scopes, ground_truth, degrees)
            # If a label's recall cannot be estimated, retry it only once, with all its tables.
            has_enough_samples = F.col("n_audited") >= search.min_audited
            is_below_target = F.when(
                has_enough_samples, F.col("recall") < search.target_recall
            )
            retry_scopes = audit.filter(
                is_below_target.otherwise(n_tables == search.seed_tables)
            )
            max_scope_size = retry_scopes.agg(F.max("scope_size")).first()[0]
            if max_scope_size is None or n_tables >= (
                max_tables := search.bits_and_tables(max_scope_size)[1]
            ):
                return self.listed_links(graph), degrees.join(components, "id"), audit
            tables = (
                F.when(has_enough_samples, n_tables * _TABLE_GROWTH)
                .otherwise(max_tables)
                .alias("tables")
            )
            retry_points = salted_join(
                self.points, retry_scopes.select("scope", tables), "scope"
            )
            candidates = self.from_cells(retry_points, n_tables, search.threshold)
            n_tables = n_tables * _TABLE_GROWTH


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid (vec_id, scope, vector, digest) per id. `scope` hashes label and length."""
    vector = F.col("embedding")
    is_valid = F.forall(vector, is_finite) & F.exists(vector, lambda value: value != 0)
    valid_rows = embeddings.filter(
        is_valid & F.isnotnull("vec_id") & F.isnotnull("label")
    )
    entry = F.struct(F.col("label"), vector.alias("vector"))
    deduped = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(entry)
    )
    rows = deduped.toDF("vec_id", "entry").select("vec_id", "entry.*")
    digest_parts = (
        F.xxhash64(F.lit(part), "label", "vector").alias(part)
        for part in ("high", "low")
    )
    scope = F.xxhash64("label", F.size("vector"))
    return rows.select(
        "vec_id",
        scope.alias("scope"),
        "vector",
        F.struct(*digest_parts).alias("digest"),
    )


class EmbeddingDuplicates(NamedTuple):
    """Per-row results, the graph's links between distinct vectors, and the audited recall.

    `recall` is the minimum over labels with audited links, or None if no label has any.
    """

    vectors: DataFrame
    links: DataFrame
    recall: float | None


def find_embedding_duplicates(
    embeddings: DataFrame, search: NeighbourSearch = NeighbourSearch()
) -> EmbeddingDuplicates:
    """Link (vec_id, embedding, label) rows within each label by double-precision cosine similarity.

    `vectors` is (vec_id, n_links, component_id, kept): the number of directly linked vectors, the
    minimum id in the connected component, and whether the row has that id. Identical vectors are
    searched once, under their minimum id. Their links, and links that overflow the neighbour lists
    of both endpoints, are counted in `vectors` but omitted from `links`. The threshold is
    inclusive. Raises `RecallError` if the audited recall is below `search.min_recall`.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Vectors of different lengths never link. Rows that share an id count
    once, using their minimum valid (label, vector). A row with a null id has no component and is
    kept. Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    vectors = materialize(_prepare_vectors(embeddings))
    by_vector = vectors.groupBy("digest", "scope", "vector")
    is_audited = F.max(F.col("vec_id") % search.audit_every == 0).alias("audited")
    distinct_vectors = by_vector.agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), is_audited
    )
    points = materialize(distinct_vectors)
    scopes = materialize(points.groupBy("scope").agg(F.count("*").alias("scope_size")))
    scoped_points = materialize(
        salted_join(points.drop("digest"), scopes, "scope", "scope_size")
    )
    links, point_results, audit = _NNDescent(scoped_points, search).run(scopes)
    recall = audit.agg(F.min("recall")).first()[0]
    if recall is not None and recall < search.min_recall:
        raise RecallError(
            f"a label's recall is {recall:.3f}; allow more tables or longer lists"
        )

    link_stats = points.join(point_results, "id", "left").select(
        "digest",
        "copies",
        (F.col("copies") - 1 + F.zeroifnull("found")).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked_points = materialize(link_stats.filter("n_links > 0"))
    linked_vectors = salted_join(
        vectors.select("vec_id", "digest"), linked_points, "digest", "copies"
    )
    component = F.coalesce("component_id", "vec_id")
    rows = embeddings.select("vec_id").join(linked_vectors, "vec_id", "left")
    result = rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
    return EmbeddingDuplicates(result, links, recall)
