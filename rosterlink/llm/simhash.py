"""Near-duplicate detection with SimHash (Charikar, 2002), using a grid join on segment popcounts.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping a
bit moves the point by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. A grid-based range join finds candidate pairs, which
are then verified on the fingerprints. There are no false negatives, and no Python runs in tasks.

Fingerprints are deduplicated first, so exact duplicates add no join cost, and a fingerprint's links
are bounded by the number of ways to flip its bits. Skewed cells are split into tiles.

Only A-Z are lowercased, and repeated shingles count once per occurrence. A text shorter than one
shingle yields a single shingle of all its words. A text that is null or has no words gets
fingerprint 0 and is matched like any other. A bit set in exactly half of the shingles is 0. Texts
are never truncated. Duplicate rows are matched like any other duplicates. Rows with a null id are
matched too, but never supply the component id. Empty input gives an empty result. Other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    bit_count,
    call_function,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from rosterlink.llm.corpus import repeat_rows, row_key, apply_copy_counts
from rosterlink.llm.expressions import WORD_PATTERN, ascii_lower
from rosterlink.operators.components import with_component
from rosterlink.operators.joins import (
    TILE_ROWS,
    salted_lookup,
    spread_lookup,
    tiled_join,
)
from rosterlink.session import materialize_iteration

FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class StaggeredGrids:
    """Staggered grids such that any two points within `max_distance` share a cell in at least one.

    On each axis, consecutive counts are separated by a boundary ("wall"), so the Manhattan distance
    between two points is the number of boundaries between them. Boundaries are assigned round-robin
    to `wall_groups` groups, with one grid for each way of excluding `max_distance` groups. More
    groups give more grids with smaller cells. Segments are kept short because the popcounts of long
    ones cluster around the mean. With the defaults, about one in fifty million pairs of unrelated
    fingerprints shares a cell.
    """

    max_distance: int = 2
    segment_bits: int = 2
    wall_groups: int = 6

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError(
                f"Segments must divide the fingerprint evenly: {self.segment_bits}"
            )
        if not 0 <= self.max_distance < self.wall_groups <= FINGERPRINT_BITS:
            raise ValueError(
                f"There must be more wall groups than {self.max_distance}."
            )

    def point(self, fingerprint: Column) -> Column:
        """Pack all segment popcounts into one long, in unary: one bit per boundary crossed."""

        def unary_popcount(offset: int) -> Column:
            segment = shiftrightunsigned(fingerprint, offset).bitwiseAND(
                2**self.segment_bits - 1
            )
            unary = call_function("shiftleft", _word(1), bit_count(segment)) - 1
            return shiftleft(unary, offset)

        return _bitwise_or_all(
            map(unary_popcount, range(0, FINGERPRINT_BITS, self.segment_bits))
        )

    def walls(self) -> list[Column]:
        """Return one bitmask per grid, selecting the bits of a `point` that identify its cell."""
        return [
            _word(
                sum(
                    1 << bit
                    for bit in range(FINGERPRINT_BITS)
                    if bit % self.wall_groups not in excluded
                )
            )
            for excluded in combinations(range(self.wall_groups), self.max_distance)
        ]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the `fingerprint` and row count (`n_rows`) for each `row_key` in `docs`.

    A fingerprint bit is set if it is set in the XXH64 hashes of more than half of the shingles.
    """
    words = regexp_extract_all(ascii_lower(col("text")), lit(WORD_PATTERN), 0)
    n_shingles = greatest(size("words") - shingle_words + 1, lit(1))
    windows = arrays_zip(
        *(F.slice("words", i + 1, n_shingles) for i in range(shingle_words))
    )
    shingle = concat_ws(" ", *(col("window")[str(i)] for i in range(shingle_words)))
    shingle_hash = when(col("place").isNull(), 0).otherwise(xxhash64(shingle))
    majority_bits = (
        shiftleft((2 * F.sum(getbit("hash", lit(bit))) > count("*")).cast("long"), bit)
        for bit in range(FINGERPRINT_BITS)
    )
    return (
        docs.select(row_key().alias("row_key"), words.alias("words"))
        .select("row_key.*", posexplode_outer(windows).alias("place", "window"))
        .withColumn("hash", shingle_hash)
        .groupBy("doc_id", "content")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS n_rows"),
            _bitwise_or_all(majority_bits).alias("fingerprint"),
        )
        .select(struct("doc_id", "content").alias("row_key"), "n_rows", "fingerprint")
    )


def find_close_pairs(
    fingerprints: DataFrame,
    grids: StaggeredGrids = StaggeredGrids(),
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Self-join distinct fingerprints to find the pairs within `grids.max_distance`.

    Each pair is returned once, with `fingerprint` < `other` and their Hamming `distance`.
    """
    grid_masks = grids.walls()
    cells = array(*(col("point").bitwiseAND(mask) for mask in grid_masks))
    points = fingerprints.select(
        "fingerprint", grids.point(col("fingerprint")).alias("point")
    )
    left = points.select("*", posexplode(cells).alias("grid", "cell"))
    right = left.withColumnsRenamed({"fingerprint": "other", "point": "other_point"})

    diff_bits = col("point").bitwiseXOR(col("other_point"))
    same_cell = array(*(diff_bits.bitwiseAND(mask) == 0 for mask in grid_masks))
    is_first_match = array_position(same_cell, True) == col("grid") + 1
    in_range = expr("fingerprint < other") & (
        bit_count(diff_bits) <= grids.max_distance
    )
    return (
        tiled_join(left, right, ["grid", "cell"], in_range & is_first_match, tile_rows)
        .selectExpr(
            "fingerprint", "other", "bit_count(fingerprint ^ other) AS distance"
        )
        .filter(col("distance") <= grids.max_distance)
    )


class SimHashJoin:
    """SimHash self-join that fingerprints `docs` once for both `components` and `links`."""

    def __init__(
        self,
        docs: DataFrame,
        grids: StaggeredGrids = StaggeredGrids(),
        shingle_words: int = 3,
    ):
        self._docs, self._grids = docs, grids
        self._rows = materialize_iteration(compute_fingerprints(docs, shingle_words))
        self._distinct = materialize_iteration(
            self._rows.groupBy("fingerprint").agg(
                expr(
                    "min(struct(isnull(row_key.doc_id) AS nameless, row_key)) AS first"
                ),
                count("*").alias("records"),
            )
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct fingerprints as (fingerprint, other, distance)."""
        return find_close_pairs(self._distinct, self._grids)

    def components(self) -> DataFrame:
        """Return each row's doc_id, fingerprint and component_id (the smallest connected id)."""
        rows = repeat_rows(self._with_keeper(), col("n_rows"), "copy")
        return rows.selectExpr(
            "row_key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
        )

    def one_of_each_component(self) -> DataFrame:
        """Deduplicate `docs`, keeping one row with the smallest id per connected component."""
        copy_counts = self._with_keeper().withColumn(
            "copies", expr("int(row_key = keeper)")
        )
        return apply_copy_counts(self._docs, copy_counts)

    def _with_keeper(self) -> DataFrame:
        labelled = materialize_iteration(
            with_component(self._distinct, "fingerprint", self._edges())
        )
        canonical_keys = labelled.groupBy("component").agg(
            F.min("first").row_key.alias("keeper")
        )
        resolved = spread_lookup(labelled, canonical_keys, "component", ["fingerprint"])
        key_counts = labelled.select("fingerprint", "records")
        return salted_lookup(
            self._rows,
            resolved.select("fingerprint", "keeper"),
            key_counts,
            ["row_key"],
        )

    def _edges(self) -> DataFrame:
        return self.links().select("fingerprint", "other")


def _word(bits: int) -> Column:
    """Reinterpret an unsigned 64-bit integer as a signed long literal."""
    return lit(bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast("long")


def _bitwise_or_all(columns: Iterable[Column]) -> Column:
    return reduce(lambda acc, column: acc.bitwiseOR(column), columns)
