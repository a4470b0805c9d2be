"""Exact Jaccard similarity self-join on word shingles, using parity sketches.

Identical shingle sets are deduplicated first. The pigeonhole join in `sketch_buckets` guarantees
that every matching pair of sets shares a bucket. Buckets are partitioned into tiles of bounded
size. Within a tile, the Hamming distance between bit sketches prunes most candidate pairs, and the
remaining pairs are verified against their shingles.

Connected components do not need edges between sets that are already connected. A large bucket is
therefore first matched within salted partitions, and then only the sets outside its largest
component are compared with all others. A cluster of a million near-duplicates takes about a million
comparisons, and no edge that affects connectivity is missed. Overlapping buckets are merged before
the second pass, so a set just outside a cluster is compared with that cluster only once.

Letters A to Z are lowercased. A text with fewer words than the shingle size yields a single shingle
of all its words. A text that is null or has no words has no shingles and matches nothing. Texts are
never truncated, and the similarity threshold is inclusive. Duplicate rows match like any other
copies. Rows with a null id also match, but never supply a component id. Empty input produces an
empty result. Other columns do not affect matching.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.corpus import (
    broadcast_if_small,
    repeat_rows,
    row_key,
    apply_copy_counts,
)
from rosterlink.llm.parity_sketches import ShingleSets, SimilarityConfig
from rosterlink.llm.sketch_buckets import (
    FAN_OUT,
    SHARD_SHINGLES,
    bucket_members,
    summarize_shingle_sets,
)
from rosterlink.operators.components import with_component
from rosterlink.operators.joins import lookup, salted_lookup, spread_lookup
from rosterlink.session import materialize_iteration, drop_size_estimate

# Target weight of each side of a tile. A set's weight is its shingle count plus `_ROW_WEIGHT`.
TILE_WEIGHT = 400_000
_ROW_WEIGHT = 256

# Approximate number of bucket members replicated to every salted partition to connect them.
_NUM_ANCHORS = 8

_LINK_SCHEMA = pa.schema(
    {"left": pa.binary(), "right": pa.binary(), "jaccard": pa.float64()}
)


class JaccardJoin:
    """Generates the match candidates in `docs` that `components` and `links` are computed from."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        tile_weight: int = TILE_WEIGHT,
        shard_shingles: int = SHARD_SHINGLES,
        fan_out: int = FAN_OUT,
    ):
        self._docs = docs
        self._similarity = similarity
        self._tile_weight = tile_weight
        self._rows = materialize_iteration(summarize_shingle_sets(docs, similarity))
        self._sets = materialize_iteration(
            self._rows.groupBy(self._rows.drop("row_key").columns).agg(
                expr(
                    "min(struct(isnull(row_key.doc_id) AS nameless, row_key)) AS first"
                ),
                count("*").alias("records"),
            )
        )
        members = bucket_members(docs, self._sets, similarity, shard_shingles, fan_out)
        weight_expr = f"n_shingles + {_ROW_WEIGHT} AS weight"
        members = materialize_iteration(
            members.selectExpr("pivot", "digest", "first.row_key", weight_expr)
        )
        buckets = members.groupBy("pivot").agg(
            count("*").alias("n_members"), self._lanes(F.sum("weight")).alias("width")
        )
        candidates = spread_lookup(
            members, buckets.where("n_members > 1"), "pivot", ["digest"]
        )
        self._members = materialize_iteration(candidates)
        candidate_keys = broadcast_if_small(
            materialize_iteration(self._members.select("row_key").distinct())
        )
        texts = docs.select(row_key().alias("row_key"), "text").join(
            candidate_keys, "row_key", "left_semi"
        )
        self._texts = materialize_iteration(texts.dropDuplicates(["row_key"]))

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles, component_id and set_id for each row.

        component_id is the smallest id in the row's connected component, and set_id is the smallest
        id among rows with an identical shingle set.
        """
        return self._classified().selectExpr(
            "row_key.doc_id",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "twin.doc_id AS set_id",
        )

    def one_of_each_component(self) -> DataFrame:
        """Deduplicate `docs`, keeping one copy of the row with the smallest id in each component."""
        row_counts = (
            self._classified().groupBy("row_key", "keeper", "n_shingles").count()
        )
        copies_expr = "if(n_shingles = 0, count, int(row_key = keeper)) AS copies"
        return apply_copy_counts(
            self._docs, row_counts.selectExpr("row_key", "count AS n_rows", copies_expr)
        )

    def links(self) -> DataFrame:
        """Return set_id, other_set_id and jaccard for every matching pair of distinct sets.

        Unlike `components`, this is quadratic in the size of a near-duplicate cluster.
        """
        members = self._members.selectExpr(
            "*", "digest AS component", "width AS height"
        )
        links = self._compare(
            _build_tile_grid(members, members), spanning=False
        ).distinct()
        for end in ("left", "right"):
            set_ids = self._sets.selectExpr(
                f"digest AS `{end}`", f"first.row_key.doc_id AS {end}_id"
            )
            links = lookup(links, set_ids, end)
        swap = "coalesce(left_id > right_id, isnull(left_id))"
        return links.selectExpr(
            f"if({swap}, right_id, left_id) AS set_id",
            f"if({swap}, left_id, right_id) AS other_set_id",
            "jaccard",
        )

    def _classified(self) -> DataFrame:
        """Return each row with the canonical row keys of its component and its shingle set."""
        sets = self._connected_sets()
        canonical_rows = sets.groupBy("component").agg(F.min("first").alias("keeper"))
        assignments = spread_lookup(sets, canonical_rows, "component", ["digest"])
        assignments = assignments.select("digest", "keeper", "first")
        rows = salted_lookup(
            self._rows, assignments, sets.select("digest", "records"), ["row_key"]
        )
        return rows.selectExpr(
            "row_key",
            "n_shingles",
            "if(n_shingles = 0, row_key, keeper.row_key) AS keeper",
            "if(n_shingles = 0, row_key, first.row_key) AS twin",
        )

    def _connected_sets(self) -> DataFrame:
        sets = self._sets.selectExpr(
            "digest", "first", "records", "digest AS component"
        )
        sets = self._merged(sets, _salt_with_anchors(self._members))
        large_bucket_members = self._members.where("width > 1")
        if large_bucket_members.isEmpty():
            return sets
        members = large_bucket_members.select("pivot", "digest", "row_key", "weight")
        members = materialize_iteration(
            members.join(sets.select("digest", "component"), "digest")
        )
        members = materialize_iteration(self._pooled(members))
        return self._merged(
            sets, _build_tile_grid(members.where("component != main"), members)
        )

    def _pooled(self, members: DataFrame) -> DataFrame:
        """Return members of multi-component buckets, with the `main` component and grid dimensions.

        A near-duplicate cluster fills many buckets with mostly the same sets, so buckets that share
        their largest (`main`) component are merged whenever that leaves fewer pairs to compare.
        """
        component_stats = members.groupBy("pivot", "component").agg(
            F.sum("weight").alias("weight"), count("*").alias("records")
        )
        buckets = component_stats.groupBy("pivot").agg(
            F.max(struct("weight", "component")).component.alias("main"),
            F.sum("records").alias("records"),
            F.sum("weight").alias("whole"),
            (F.sum("weight") - F.max("weight")).alias("rest"),
        )
        buckets = materialize_iteration(buckets.where("rest > 0"))

        def join_to_members(bucket_attrs: DataFrame) -> DataFrame:
            bucket_sizes = buckets.select("pivot", "records")
            joined = salted_lookup(
                members, bucket_attrs, bucket_sizes, ["digest"], "inner"
            )
            return joined.drop("pivot").distinct()

        pooled_weights = (
            join_to_members(buckets.select("pivot", "main"))
            .groupBy("main")
            .agg(
                expr("sum(weight) AS pool_whole"),
                expr("sum(if(component = main, 0, weight)) AS pool_rest"),
            )
        )
        unpooled_costs = buckets.groupBy("main").agg(
            expr("min(pivot) AS pool"), expr("sum(double(whole) * rest) AS pairs")
        )
        pools = pooled_weights.join(unpooled_costs, "main").where(
            "double(pool_whole) * pool_rest < pairs"
        )
        grids = lookup(buckets, pools, "main").select(
            "pivot",
            "main",
            coalesce("pool", "pivot").alias("pool"),
            self._lanes(coalesce("pool_whole", "whole")).alias("width"),
            self._lanes(coalesce("pool_rest", "rest")).alias("height"),
        )
        return join_to_members(grids).withColumnRenamed("pool", "pivot")

    def _merged(self, sets: DataFrame, tiles: DataFrame) -> DataFrame:
        edges = self._compare(tiles, spanning=True).select("left", "right")
        nodes = sets.withColumnRenamed("component", "node")
        return materialize_iteration(with_component(nodes, "node", edges).drop("node"))

    def _compare(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Find matches within each tile, splitting the text join across tasks for skewed sets."""
        similarity = self._similarity
        tile_rows = tiles.select("pivot", "x", "y", "probes", "component", "row_key")
        # Spark estimates size from the far smaller member count, so force it to use runtime statistics.
        return (
            spread_lookup(
                drop_size_estimate(tile_rows),
                self._texts,
                "row_key",
                ["pivot", "x", "y"],
            )
            .drop("row_key")
            .groupBy("pivot", "x", "y")
            .applyInArrow(
                lambda tile: _find_tile_links(tile, similarity, spanning),
                from_arrow_schema(_LINK_SCHEMA),
            )
        )

    def _lanes(self, weight: Column) -> Column:
        return ceil(weight / self._tile_weight)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row of `docs` with the smallest id in each near-duplicate cluster."""
    return JaccardJoin(docs, similarity).one_of_each_component()


def _hash_salt(num_salts_col: str) -> Column:
    return pmod(xxhash64(lit(num_salts_col), "pivot", "digest"), num_salts_col)


def _salt_with_anchors(members: DataFrame) -> DataFrame:
    is_anchor = _hash_salt("n_members") < _NUM_ANCHORS
    replicated = repeat_rows(members, when(is_anchor, col("width")).otherwise(1), "x")
    salt = when(is_anchor, col("x")).otherwise(_hash_salt("width"))
    return replicated.withColumns(
        {"x": salt, "y": lit(0), "probes": lit(True), "component": col("digest")}
    )


def _build_tile_grid(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Replicate rows so that each of a bucket's `probes` shares a tile with each of its `targets`."""
    probe_rows = repeat_rows(
        probes.withColumn("y", _hash_salt("height")), col("width"), "x"
    )
    target_rows = repeat_rows(
        targets.withColumn("x", _hash_salt("width")), col("height"), "y"
    )
    probe_rows = probe_rows.withColumn("probes", lit(True))
    target_rows = target_rows.withColumn("probes", lit(False))
    return probe_rows.unionByName(target_rows)


def _find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return edges from a tile's probes to other components; only a spanning forest if `spanning`."""
    tile = tile.sort_by([("probes", "descending"), ("component", "ascending")])
    sets = ShingleSets(tile["text"].combine_chunks(), similarity)
    sketches, sizes = sets.bit_sketches(), sets.sizes
    encoded = tile["component"].combine_chunks().dictionary_encode()
    component_ids = encoded.dictionary.to_pylist()
    labels = encoded.indices.to_numpy().copy()
    links = []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        candidates = probe + np.flatnonzero(labels[probe:] != labels[probe])
        if not len(candidates):
            continue
        max_diffs = similarity.max_difference(sizes[probe], sizes[candidates])
        hamming = np.bitwise_count(sketches[candidates] ^ sketches[probe]).sum(
            axis=1, dtype=np.int64
        )
        within_bound = (
            np.maximum(hamming, abs(sizes[candidates] - sizes[probe])) <= max_diffs
        )
        for candidate, max_diff in zip(
            candidates[within_bound], max_diffs[within_bound]
        ):
            probe_label = labels[probe]
            candidate_label = labels[candidate]
            if (
                probe_label != candidate_label
                and (difference := sets.difference(probe, candidate)) <= max_diff
            ):
                total_size = sizes[probe] + sizes[candidate]
                jaccard = (total_size - difference) / (total_size + difference)
                links.append(
                    (
                        *sorted(
                            (component_ids[probe_label], component_ids[candidate_label])
                        ),
                        jaccard,
                    )
                )
                if spanning:
                    labels[labels == candidate_label] = probe_label
    return pa.Table.from_pylist(
        [dict(zip(_LINK_SCHEMA.names, link)) for link in links], _LINK_SCHEMA
    )
