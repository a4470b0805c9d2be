"""Greedy one-to-one assignment, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from rosterlink.operators.joins import lookup, union_all
from rosterlink.operators.ranking import first_per_key, top_per_key, with_row_number
from rosterlink.session import materialize_iteration, materialize


def assign_one_to_one(bids: DataFrame, items: DataFrame) -> DataFrame:
    """Greedily match bidders to items, skipping pairs whose bidder or item is already assigned.

    Pairs are ordered by highest `score`, then lowest `bidder`, then lowest `item`. Items that are
    interchangeable for all bidders form a lot: `items` maps each `item` to its `lot`, and `bids`
    has one `score` per `bidder` and `lot`. A thousand bidders for a thousand interchangeable items
    therefore need only a thousand bid rows.

    A bidder's `choice` is the set of lots tied for its best score. For every choice, each iteration
    assigns all bidders that no competitor can outrank, then drops the bids of assigned bidders and
    exhausted lots. The number of iterations depends on the longest chain of competing bidders with
    different choices, not on the data size.
    """
    bids = materialize(bids)
    available_items = materialize(items)
    assignments = [bids.join(available_items, "lot").limit(0)]
    while not bids.isEmpty():
        safe_bids = materialize(_safe_bids(bids))
        bidders = safe_bids.select("choice", "rank", "bidder", "score").distinct()
        candidate_items = lookup(
            available_items,
            safe_bids.select("choice", "lot").distinct(),
            "lot",
            "inner",
        )
        ranked_bidders = with_row_number(bidders, ["choice"], ["rank"])
        matches = ranked_bidders.join(
            with_row_number(candidate_items, ["choice"], ["item"]),
            ["choice", "position"],
        )
        matches = materialize(matches.select("bidder", "item", "score"))
        assignments.append(matches)
        available_items = materialize_iteration(
            available_items.join(matches, "item", "left_anti")
        )
        pending_bids = lookup(bids, matches.select("bidder"), "bidder", "left_anti")
        bids = materialize_iteration(
            lookup(
                pending_bids,
                available_items.select("lot").distinct(),
                "lot",
                "left_semi",
            )
        )
    return union_all(assignments).select("bidder", "item", "score")


def _safe_bids(bids: DataFrame) -> DataFrame:
    """Return the best bids of bidders guaranteed the next items of their choice, while any remain.

    A bidder is safe if it ranks first for every lot in its choice (Preis, 1999). Lower-ranked
    bidders with the same choice are also safe, up to the first competing bid on one of those lots.
    """
    lot_sets_by_score = bids.groupBy("bidder", "score").agg(
        expr(
            "struct(bit_xor(xxhash64(1, lot)) a, bit_xor(xxhash64(2, lot)) b) AS choice"
        )
    )
    choices = first_per_key(lot_sets_by_score, ["bidder"], [-col("score")])
    ranked_bids = lookup(bids, choices, ["bidder", "score"])
    ranked_bids = materialize(
        ranked_bids.withColumn("rank", struct(-col("score"), "bidder"))
    )
    best_ranks = ranked_bids.groupBy("lot", "choice").agg(F.min("rank").alias("rank"))
    runners_up = top_per_key(best_ranks, ["lot"], ["rank"], 2).filter("position = 2")
    best_bids = ranked_bids.filter("choice IS NOT NULL")
    contested_bids = lookup(
        best_bids, runners_up.selectExpr("lot", "rank AS first_rival"), "lot", "inner"
    )
    return best_bids.join(
        contested_bids.filter("rank >= first_rival"), "bidder", "left_anti"
    )
