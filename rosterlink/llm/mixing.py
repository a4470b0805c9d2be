"""Mix sources to target weights by balanced sampling with the cube method (Deville and Tille, 2004).

A source's target determines the expected number of copies of each of its documents. The integer
part of that rate is always included, and the fractional part is an inclusion probability. The
flight phase runs a random walk on the probabilities in the null space of two constraints, the
source's word and document counts, until all but a few are 0 or 1. The landing phase rounds the rest.

Large sources are hash-partitioned into cells, whose unresolved rows are pooled and sampled again,
so tasks only hold one cell at a time. Results depend only on the seed and the row contents, not on
row order or partitioning.

Null or empty text has size 0, and texts are never split, regardless of length. Null is treated as
a regular source. Sources with no words or no positive weight contribute no rows. Rows with the same
id, text and source are sampled as a single unit. Documents of equal size have equal inclusion
probabilities, with ties broken by the seed. Empty input returns an empty result. Other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from rosterlink.llm.corpus import (
    skew_join_groups,
    repeat_rows,
    row_key,
    apply_copy_counts,
)
from rosterlink.llm.text_arrays import TextBuffer, apply_text_udf
from rosterlink.operators.joins import lookup, union_all
from rosterlink.operators.ranking import with_row_number
from rosterlink.session import materialize_iteration, create_local_df

# Adds a `weight` column to a DataFrame of `source`, `source_size` and `n_units`, one row per source.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_REPEATS = 3
CELL_ROWS = 1_000

# The landing phase enumerates all roundings of up to this many documents.
LANDING_ROWS = 12

# In the landing phase, missing the word target by the median document size makes a rounding
# e ** 100 times less likely, and missing the document count by one makes it e ** 3 times less likely.
_WORD_PENALTY, _DOCUMENT_PENALTY = 100, 3

_SNAP_TOLERANCE = 1e-9


def fixed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that assigns the given weights and excludes unlisted sources."""
    rows = [(source, float(weight)) for source, weight in weights.items()]
    return lambda sources: lookup(
        sources,
        create_local_df(sources.sparkSession, rows, "source string, weight double"),
        "source",
    )


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked_df = with_row_number(sources, [], [asc_nulls_last("source")])
        weight_idx = ((col("position") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(w) for w in weights])[weight_idx]
        ).drop("position")

    return assign_weights


def allocate_source_targets(
    sources: DataFrame, fraction: float, max_repeats: float
) -> DataFrame:
    """Add `target`, allocating `fraction` of the total size by `weight` using water-filling.

    Each source is capped at `max_repeats` times its size. The excess is redistributed to the other
    sources by weight until none exceeds its cap.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        is_capped = weight * level > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_level = (
            (fraction * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = next_level


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Compute the `copies` to sample of each distinct row, which occurs `n_rows` times in `docs`.

    The other output columns are row_key, source, size (in words), source_size and target.
    """
    if cell_rows < 2 * LANDING_ROWS:
        raise ValueError(f"A cell must hold at least {2 * LANDING_ROWS} rows.")
    word_count = apply_text_udf(
        lambda texts: pa.array(np.diff(TextBuffer(texts).word_bounds)), "long"
    )
    sizes_df = docs.select(
        row_key("source").alias("row_key"), "source", word_count.alias("size")
    )
    units_df = materialize_iteration(
        sizes_df.groupBy(sizes_df.columns).agg(count("*").alias("n_rows"))
    )
    sources = units_df.groupBy("source").agg(
        expr("sum(size * n_rows) AS source_size"), count("*").alias("n_units")
    )
    targets_df = allocate_source_targets(
        materialize_iteration(weight_fn(sources)), fraction, max_repeats
    )
    pending_df = skew_join_groups(
        units_df, targets_df, ["source"], "n_units", ["row_key"]
    ).select(
        *units_df.columns,
        "source_size",
        "target",
        expr("n_rows * coalesce(try_divide(target, source_size), 0) AS copies"),
        xxhash64(lit(seed), "row_key").alias("draw"),
        ceil(col("n_units") / cell_rows).alias("cells"),
    )
    resolved_dfs = []
    is_resolved = col("copies") == floor("copies")
    while True:
        pending_df = pending_df.withColumn("cell", pmod("draw", "cells"))
        sampled_df = materialize_iteration(
            pending_df.groupBy("source", "cell").applyInArrow(
                _cube_sample_cell, pending_df.schema
            )
        )
        resolved_dfs.append(sampled_df.filter(is_resolved))
        next_num_cells = ceil(col("cells") * LANDING_ROWS / cell_rows)
        pending_df = sampled_df.filter(~is_resolved).withColumn("cells", next_num_cells)
        if pending_df.isEmpty():
            plan = union_all(resolved_dfs).drop("draw", "cells", "cell")
            return plan.withColumn("copies", col("copies").cast("long"))


def summarize_mix_plan(plan: DataFrame) -> DataFrame:
    """Return doc_id, size, source_size, target, taken, copies and source for each input row."""
    copies_sql = "copies DIV n_rows + int(repeat < copies % n_rows)"
    return repeat_rows(plan, col("n_rows"), "repeat").selectExpr(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        f"size * ({copies_sql}) AS taken",
        f"{copies_sql} AS copies",
        "source",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` as many times as `plan` specifies. Copies keep their id."""
    return apply_copy_counts(docs, plan, row_key("source"))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Resolve all but `LANDING_ROWS` probabilities to 0 or 1, preserving expectations and totals.

    Any three documents have a direction that preserves both the word and the document total. All
    consecutive triples step along theirs at once, until one probability in each reaches 0 or 1.
    """
    probs = _snap_probabilities(probs)
    while len(unresolved := np.flatnonzero(probs % 1)) > LANDING_ROWS:
        num_triples = min(len(unresolved) // 3, len(unresolved) - LANDING_ROWS)
        triples = unresolved[: 3 * num_triples].reshape(num_triples, 3)
        current = probs[triples]
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        probs[triples] = _snap_probabilities(current + step[:, None] * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities, sampling a rounding weighted by likelihood and balance."""
    unresolved = np.flatnonzero(probs % 1)
    if not len(unresolved):
        return probs
    fractional_probs = probs[unresolved]
    word_counts = sizes[unresolved]
    roundings = (
        np.arange(1 << len(fractional_probs))[:, None]
        >> np.arange(len(fractional_probs))
        & 1
    )
    logits = np.log(np.where(roundings, fractional_probs, 1 - fractional_probs)).sum(
        axis=1
    )
    logits -= (
        _WORD_PENALTY
        * abs((roundings - fractional_probs) @ word_counts)
        / max(np.median(word_counts), 1)
    )
    logits -= _DOCUMENT_PENALTY * abs((roundings - fractional_probs).sum(axis=1))
    rounded = probs.copy()
    rounded[unresolved] = roundings[np.argmax(logits + rng.gumbel(size=len(logits)))]
    return rounded


def _cube_sample_cell(cell: pa.Table) -> pa.Table:
    """Run the flight phase, longest documents first, then landing if the source has one cell left."""
    cell = cell.sort_by([("size", "descending"), ("draw", "ascending")])
    rng = np.random.default_rng(int(cell["draw"].to_numpy().view(np.uint64).sum()))
    sizes = cell["size"].to_numpy().astype(float)
    base_copies, probs = np.divmod(cell["copies"].to_numpy(), 1)
    probs = run_flight_phase(probs, sizes, rng)
    if cell["cells"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes, rng)
    return cell.set_column(
        cell.column_names.index("copies"), "copies", [base_copies + probs]
    )


def _snap_probabilities(probs: np.ndarray) -> np.ndarray:
    return np.where(
        abs(probs - probs.round()) < _SNAP_TOLERANCE, abs(probs.round()), probs
    )
