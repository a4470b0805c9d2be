"""An exact similarity join on names within blocks, such as all people with the same birth date."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, least, lit

from rosterlink.functions.names import NAME_THRESHOLD, passes, with_raw_score
from rosterlink.operators.joins import (
    TILE_ROWS,
    partition_into_tiles,
    count_rows_per_key,
    materialize_keys,
    tiled_join,
    union_all,
)
from rosterlink.operators.name_filters import (
    MIN_FILTER_THRESHOLD,
    indexed_signatures,
    may_exceed_threshold,
    probing_signatures,
    find_segment_candidates,
    get_sketch_columns,
    with_sketch,
    word_signatures,
)
from rosterlink.operators.name_tiles import screen_tile
from rosterlink.operators.ranking import first_per_key, top_per_key
from rosterlink.operators.signature_join import PAIRS_PER_ROW, signature_join
from rosterlink.session import materialize, get_task_count

# A block with more row pairs than this is treated as skewed.
MAX_BLOCK_PAIRS = 4_000_000

# Signatures multiply the rows to shuffle, so they only help if both sides exceed this row count.
MIN_SIGNATURE_ROWS = 5_000

# A threshold that accepts every score, including 0.
ANY_SCORE = -1

# Ratio of candidates to probes in a screened tile. The more candidates a probe is compared with at
# once, the higher its top scores, and the more of the remaining candidates can be pruned.
_SCREEN_TILE_FACTOR = 6

# Multiplier for the rows on each side of a tile that is searched with a segment index.
_INDEX_STRETCH = 50


@dataclass(frozen=True)
class NameJoin:
    """Matches the names in a probe table to similar names of `people` in the same block.

    `people` has the `block` columns, `name_key` and `id`; probes have the `block` columns and
    `name_key`. A null in a block column matches nothing. Both sides are read more than once, so
    they should be materialized or otherwise cheap to read. To search the same people repeatedly,
    precompute `with_sketch` on their `name_key` and pass that table as `sketched`.

    Names are deduplicated before comparison, and only candidate pairs are emitted and scored.
    The join strategy depends on the data, but does not affect the result:

    * Regular blocks use an equi-join whose condition prunes pairs by their sketches.
    * Skewed blocks are also partitioned into tiles. If both sides are large, only names that share
      a signature are compared. A very frequent signature is extended until only similar names
      share it. `fine_signatures` suit a block that grows with the data: nearly all of them are
      generated and looked up within tasks, without being shuffled.
    * Below a threshold of 80 neither filter is selective, so tiles use branch-and-bound search.
    """

    people: DataFrame
    block: Sequence[str]
    max_block_pairs: int = MAX_BLOCK_PAIRS
    min_signature_rows: int = MIN_SIGNATURE_ROWS
    tile_rows: int = TILE_ROWS
    fine_signatures: bool = False
    pairs_per_row: float = PAIRS_PER_ROW
    sketched: DataFrame | None = None

    def similar(
        self,
        probes: DataFrame,
        threshold: int = NAME_THRESHOLD,
        enough: int | None = None,
    ) -> DataFrame:
        """Return every pair of deduplicated names that scores above the threshold.

        The result has the block, the probe's `name_key`, the `found_key` and their `raw_score`.
        `namesakes` counts the people in the block with the found key; `id` is their lowest id.
        If `enough` is set, matches outside each probe's top `enough` names may be omitted.
        """
        is_comparable = self._is_comparable(threshold)
        probes = probes.filter(is_comparable).select(*self.block, "name_key")
        people = self._candidates(
            is_comparable, sketches=threshold >= MIN_FILTER_THRESHOLD
        )
        if threshold < MIN_FILTER_THRESHOLD:
            pairs = self._screened_pairs(
                probes, people, max(threshold, ANY_SCORE), enough
            )
        elif (skewed_blocks := self._crowded_blocks(probes, people)) is None:
            pairs = self._pairs_by_block(probes, people, threshold)
        else:
            pairs = self._pairs_either_way(probes, people, skewed_blocks, threshold)
        scored = with_raw_score(
            pairs.select(self._pair_columns), "name_key", "found_key"
        )
        return scored.filter(passes(threshold))

    def similar_people(
        self, probes: DataFrame, threshold: int = NAME_THRESHOLD
    ) -> DataFrame:
        """Like `similar`, but return a row for each matched person, with all their columns."""
        people = self.people.withColumnRenamed("name_key", "found_key")
        matches = materialize(self.similar(probes, threshold).drop("id", "namesakes"))
        return tiled_join(
            matches, people, [*self.block, "found_key"], tile_rows=self.tile_rows
        )

    def closest_people(self, matches: DataFrame, count: int) -> DataFrame:
        """Return the top `count` people for each probe name, given the output of `similar`.

        Rows have all person columns and a `position`, ranked by highest score, then lowest id.
        """
        people = self.people.withColumnRenamed("name_key", "found_key")
        top_per_name = top_per_key(people, [*self.block, "found_key"], ["id"], count)
        joined = matches.drop("id", "namesakes").join(
            top_per_name, [*self.block, "found_key"]
        )
        return top_per_key(
            joined, [*self.block, "name_key"], [desc("raw_score"), "id"], count
        )

    def best(self, probes: DataFrame, threshold: int = NAME_THRESHOLD) -> DataFrame:
        """Return the `id` with the highest passing `raw_score` per block and probe `name_key`.

        Ties are broken by lowest id.
        """
        keys = [*self.block, "name_key"]
        strong_matches = []
        if threshold < MIN_FILTER_THRESHOLD:
            # Most names have a close match, which the filters find at a fraction of the cost.
            strong_matches.append(materialize(self.best(probes, NAME_THRESHOLD)))
            probes = materialize(
                probes.select(keys).subtract(strong_matches[0].select(keys))
            )
        matches = self.similar(probes, threshold, enough=1).select(
            *keys, "id", "raw_score"
        )
        best_matches = first_per_key(matches, keys, [-col("raw_score"), "id"])
        return union_all([best_matches, *strong_matches])

    def _is_comparable(self, threshold: int) -> Column:
        conditions = [f"{column} IS NOT NULL" for column in self.block]
        if threshold > ANY_SCORE:
            conditions.append("name_key != ''")
        return expr(" AND ".join(conditions))

    def _candidates(self, is_comparable: Column, sketches: bool) -> DataFrame:
        people = self.people
        renames = {"name_key": "found_key"}
        if sketches and self.sketched is not None:
            people = self.sketched
            renames |= dict(
                zip(get_sketch_columns("name_key"), get_sketch_columns("found_key"))
            )
        return (
            people.filter(is_comparable)
            .select(*self.block, *renames, "id")
            .withColumnsRenamed(renames)
        )

    def _crowded_blocks(self, probes: DataFrame, people: DataFrame) -> DataFrame | None:
        pair_count = expr("greatest(left_rows, 1D) * greatest(right_rows, 1D)")
        block_sizes = count_rows_per_key(probes, people, self.block)
        return materialize_keys(block_sizes.filter(pair_count > self.max_block_pairs))

    def _pairs_either_way(
        self, probes: DataFrame, people: DataFrame, crowded: DataFrame, threshold: int
    ) -> DataFrame:
        """Join regular blocks directly and tile only skewed ones, as tiling takes extra passes."""

        def filter_inputs(how: str) -> list[DataFrame]:
            return [df.join(crowded, list(self.block), how) for df in (probes, people)]

        regular_pairs = self._pairs_by_block(*filter_inputs("left_anti"), threshold)
        tiled_pairs = self._pairs_by_tile(
            *filter_inputs("left_semi"), crowded, min(threshold, 99)
        )
        return union_all(
            [pairs.select(self._pair_columns) for pairs in (regular_pairs, tiled_pairs)]
        )

    def _pairs_by_block(
        self, probes: DataFrame, people: DataFrame, threshold: int
    ) -> DataFrame:
        """Join regular blocks, using one shuffle by block for both deduplication and the join."""
        num_partitions = get_task_count(probes.sparkSession)
        probe_names = with_sketch(
            probes.repartition(num_partitions, *self.block).distinct(), "name_key"
        )
        candidates = self._sketched_names(
            self._known_names(people.repartition(num_partitions, *self.block))
        )
        joined = probe_names.hint("merge").join(candidates, list(self.block))
        return joined.filter(may_exceed_threshold("name_key", "found_key", threshold))

    def _pairs_by_tile(
        self, probes: DataFrame, people: DataFrame, crowded: DataFrame, threshold: int
    ) -> DataFrame:
        block = list(self.block)
        num_partitions = get_task_count(probes.sparkSession)
        probe_names = materialize(
            with_sketch(probes.distinct().repartition(num_partitions), "name_key")
        )
        candidates = materialize(
            self._sketched_names(self._known_names(people).repartition(num_partitions))
        )
        sketch_filter = may_exceed_threshold("name_key", "found_key", threshold)
        large_blocks = crowded.filter(
            least("left_rows", "right_rows") > self.min_signature_rows
        )
        if large_blocks.isEmpty():
            return tiled_join(
                probe_names, candidates, block, sketch_filter, self.tile_rows
            )

        def filter_to_large_blocks(names: DataFrame) -> DataFrame:
            return names.join(large_blocks, block, "left_semi")

        def add_signatures(names: DataFrame, key: str, probing: bool) -> DataFrame:
            small_block_names = names.join(large_blocks, block, "left_anti").withColumn(
                "signature", lit(0)
            )
            if self.fine_signatures:
                signature_fn = partial(word_signatures, probing=probing)
            else:
                signature_fn = probing_signatures if probing else indexed_signatures
            return union_all(
                [
                    small_block_names,
                    signature_fn(filter_to_large_blocks(names), key, threshold),
                ]
            )

        sides = add_signatures(probe_names, "name_key", probing=True), add_signatures(
            candidates, "found_key", probing=False
        )
        pairs = [
            signature_join(
                *sides, block, sketch_filter, self.tile_rows, self.pairs_per_row
            )
        ]
        if self.fine_signatures:
            probe_names = filter_to_large_blocks(probe_names).select(*block, "name_key")
            candidates = filter_to_large_blocks(candidates).select(
                *block, "found_key", "id", "namesakes"
            )
            tile_rows = self.tile_rows * _INDEX_STRETCH
            pairs.append(
                find_segment_candidates(
                    probe_names, candidates, block, threshold, tile_rows
                )
            )
        return union_all([part.select(self._pair_columns) for part in pairs]).distinct()

    def _screened_pairs(
        self, probes: DataFrame, people: DataFrame, threshold: int, enough: int | None
    ) -> DataFrame:
        block = list(self.block)
        # Drop blocks with no probes, since each would still trigger a Python UDF call.
        candidates = self._known_names(people).join(
            probes.select(block).distinct(), block, "left_semi"
        )
        probe_names = probes.distinct()
        probe_names, candidates, tile_keys = partition_into_tiles(
            probe_names, candidates, block, self.tile_rows, _SCREEN_TILE_FACTOR
        )

        def screen_group(probe_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            return screen_tile(probe_table, candidate_table, threshold, enough)

        tiles = probe_names.groupBy(tile_keys).cogroup(candidates.groupBy(tile_keys))
        return tiles.applyInArrow(
            screen_group,
            probe_names.unionByName(candidates, allowMissingColumns=True).schema,
        )

    def _known_names(self, people: DataFrame) -> DataFrame:
        return people.groupBy(
            [column for column in people.columns if column != "id"]
        ).agg(F.min("id").alias("id"), F.count("*").alias("namesakes"))

    def _sketched_names(self, candidates: DataFrame) -> DataFrame:
        return (
            with_sketch(candidates, "found_key")
            if self.sketched is None
            else candidates
        )

    @property
    def _pair_columns(self) -> list[str]:
        return [*self.block, "name_key", "found_key", "id", "namesakes"]
