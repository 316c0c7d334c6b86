"""Sums along a linked list that is spread over many machines."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

#: The list is shortened until so few elements are left; one task walks through those.
WALKED = 5_000


def _walk(weights: list[str]):
    """Sums up the few elements that are left, from the end of the list to its beginning."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [part for part in parts if len(part)]
        if not rows:
            return
        rows = pd.concat(rows).set_index("id")
        followers = rows["next"].to_dict()
        order, at = [], rows.index[rows["previous"].isna()][0]
        while not pd.isna(at):
            order.append(int(at))
            at = followers[int(at)]
        yield rows.loc[order[::-1], weights].cumsum().reset_index()
    return run


def list_sums(links: DataFrame, weights: list[str]) -> DataFrame:
    """For every element of one list, the sum of each weight from it to the end.

    ``links`` has a row per element: ``id``, ``next`` (null for the last) and the
    weights, all bigint. In every round the elements whose random number is lower
    than those of both neighbours, about a third, hand their weights to the one
    before and leave. The few that remain are summed up by one task. Then the
    others come back, the last to leave first: the sum of each is its own weight
    and the sum of the element that followed it. Rounds grow with the logarithm
    of the length; the rows moved in all rounds together, in proportion to it.
    An empty list gives no rows.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def told(id: str, weighted: bool = False, **new: str) -> list:
        """A message to the element ``id`` about its neighbours or weights."""
        return [F.col(id).alias("id"),
                *((F.col(new[c]) if c in new else F.lit(None).cast("bigint")).alias(c) for c in ("previous", "next", "new_previous", "new_next")),
                *((F.col(w) if weighted else F.lit(0).cast("bigint")).alias(w) for w in weights)]

    def gathered(messages: DataFrame) -> DataFrame:
        return (messages.groupBy("id").agg(*(F.coalesce(F.max(f"new_{c}"), F.max(c)).alias(c) for c in ("previous", "next")),
                                           *(F.sum(w).alias(w) for w in weights)).checkpoint())

    rest = gathered(links.select(told("id", True, next="next")).union(links.where("next IS NOT NULL").select(told("next", previous="id"))))
    left: list[DataFrame] = []
    while rest.count() > WALKED:
        number = [F.xxhash64(c, F.lit(len(left))) for c in ("id", "previous", "next")]
        inside = F.col("previous").isNotNull() & F.col("next").isNotNull()
        leaves = inside & (number[0] < number[1]) & (number[0] < number[2])
        gone = rest.where(leaves)
        left.append(gone.select("id", "next", *weights))
        rest = gathered(rest.where(~leaves).select(told("id", True, previous="previous", next="next"))
                        .union(gone.select(told("previous", True, new_next="next")))
                        .union(gone.select(told("next", new_previous="previous"))))
    sums = rest.coalesce(1).mapInPandas(_walk(weights), links.select("id", *weights).schema)
    for gone in reversed(left):
        sums = sums.checkpoint()
        after = sums.select(F.col("id").alias("next"), *(F.col(w).alias(f"{w}_after") for w in weights))
        sums = sums.union(gone.join(after, "next").select("id", *((F.col(w) + F.col(f"{w}_after")).alias(w) for w in weights)))
    return sums.checkpoint()
