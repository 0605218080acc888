"""Iterative graph algorithms over race results, as Spark joins and windows.

Neither algorithm materialises driver pairs: the head-to-head graph is
implied by each race's finishing order, and the teammate graph by shared
(race, constructor) entries.  Each round is a few joins and aggregates and ends
with a reliable checkpoint, so neither plans nor repeated work grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def beat_rank(entries: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
              max_rounds: int = 200, compare_every: int = 5) -> DataFrame:
    """PageRank over 'finished behind' edges: every race adds one unit of
    weight from each classified driver to each driver placed ahead.

    ``entries`` holds (raceId, driverId, place).  A driver's out-weight is
    the number of drivers ahead of it summed over its races, and the score
    flowing into driver v from race r is the sum of score/out-weight over the
    drivers placed behind v in r: a suffix sum in the race's order, so no
    pair of drivers is ever formed.  Scores sum to 1; drivers without
    out-edges spread their score evenly.  That adds the same to every driver, so the
    rounds leave it out and the scores are scaled to 1 at the end.

    A round is one job: it sends the scores, two numbers for each driver, to the entries,
    which stay where they are.  Scores are compared every ``compare_every`` rounds.
    """
    checkpoint_root(entries.sparkSession)
    by_race = Window.partitionBy("raceId").orderBy(F.desc("place"))
    # Dealt by race once; every round reads the rows where they are.
    ahead = F.count(F.lit(1)).over(Window.partitionBy("raceId").orderBy("place").rangeBetween(Window.unboundedPreceding, -1))
    placed = entries.select("raceId", "driverId", "place").repartition("raceId").checkpoint()
    drivers = placed.withColumn("__ahead", ahead).groupBy("driverId").agg(F.sum("__ahead").alias("__w")).checkpoint()
    n = drivers.count()
    behind = by_race.rangeBetween(Window.unboundedPreceding, -1)
    scores = before = drivers.select("driverId", "__w", F.lit(1.0 / max(n, 1)).alias("score"))
    for i in range(1, max_rounds + 1):
        share = scores.select("driverId", "__w", F.when(F.col("__w") > 0, F.col("score") / F.col("__w")).alias("__share"))
        flow = (placed.join(F.broadcast(share), "driverId")
                      .withColumn("__in", F.sum("__share").over(behind))
                      .groupBy("driverId").agg(F.sum("__in").alias("__in"), F.first("__w").alias("__w")))
        scores = flow.select("driverId", "__w", ((1 - damping) / max(n, 1) + damping * F.coalesce("__in", F.lit(0.0))).alias("score")).checkpoint()
        if i % compare_every == 0:
            change, total = (scores.join(before.select("driverId", F.col("score").alias("__old")), "driverId")
                                   .agg(F.sum(F.abs(F.col("score") - F.col("__old"))), F.sum("score")).first())
            if n == 0 or change < tolerance * total:
                return scores.select("driverId", (F.col("score") / F.lit(total)).alias("score"))
            before = scores
    raise RuntimeError(f"scores still change after {max_rounds} rounds")


def _is_settled(links: DataFrame) -> bool:
    """Whether each member has one link, to a member that has none."""
    ends = links.select(F.col("member").alias("end"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("smaller").alias("end"), F.lit(0).alias("up")))
    return ends.groupBy("end").agg(F.sum("up").alias("up"), F.min("up").alias("least")).filter(
        "up > 1 OR up = 1 AND least = 0").isEmpty()


def connected_components(memberships: DataFrame, member: str, group: str,
                         max_rounds: int = 100) -> DataFrame:
    """Component of every member, named by its smallest member id, where two
    members are linked when they share a group.

    Each member of a group starts with a link to the group's smallest one.  A round has
    two steps that keep components together: all larger neighbours of a member are
    linked to its smallest neighbour, then all smaller ones.  Links soon point at the
    smallest member itself, whatever the shape: a chain shrinks to a part of its length
    in each round.  Raises ``RuntimeError`` after ``max_rounds`` rounds.
    """
    checkpoint_root(memberships.sparkSession)
    edges = memberships.select(F.col(member).alias("member"), F.col(group).alias("group")).distinct().checkpoint()
    first = edges.groupBy("group").agg(F.min("member").alias("smaller"))
    links = edges.join(first, "group").filter("member > smaller").select("member", "smaller").distinct().checkpoint()
    for _ in range(max_rounds):
        if _is_settled(links):
            found = edges.select("member").distinct().join(links, "member", "left")
            return found.select(F.col("member").alias(member), F.coalesce("smaller", "member").alias("component"))
        both = links.unionByName(links.select(F.col("smaller").alias("member"), F.col("member").alias("smaller")))
        least = both.groupBy("member").agg(F.min("smaller").alias("least"))
        links = (both.filter("smaller > member").join(least, "member")
                     .select(F.col("smaller").alias("member"), F.least("member", "least").alias("smaller")).distinct())
        least = links.groupBy("member").agg(F.min("smaller").alias("least"))
        links = (links.join(least, "member").filter("smaller > least").select(F.col("smaller").alias("member"), F.col("least").alias("smaller"))
                      .unionByName(least.select("member", F.col("least").alias("smaller"))).distinct().checkpoint())
    raise RuntimeError(f"components still grow after {max_rounds} rounds")
