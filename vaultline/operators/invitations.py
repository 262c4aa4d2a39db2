"""Who brought whom: chains of invitations followed back to the user who started them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVITED_EVENT = "add"


def first_invitations(log: DataFrame) -> DataFrame:
    """Each invited user's earliest invitation by someone else: ``user_id, inviter_id, invited_dt``.

    At equal times the smallest inviter counts.
    """
    invited = log.where((F.col("event") == F.lit(INVITED_EVENT)) & F.col("datetime").isNotNull() & (F.col("user_id") != F.col("user_id_from")))
    first = F.min(F.struct("datetime", "user_id_from")).alias("first")
    return invited.groupBy("user_id").agg(first).select("user_id", F.col("first.user_id_from").alias("inviter_id"), F.col("first.datetime").alias("invited_dt"))


def invitation_origins(log: DataFrame) -> DataFrame:
    """The start of every invited user's chain: ``user_id, inviter_id, invited_dt, origin_id, steps``.

    A chain goes on through the inviter's own invitation where that is strictly earlier. Every user
    points to the next user on the chain; each round replaces the pointer by the pointer's own, which
    doubles the reach, so a chain of n invitations takes about log2(n) joins. Users whose pointer has
    reached the end take no part in further rounds.
    """
    invitations = first_invitations(log).checkpoint()
    earlier = invitations.select(F.col("user_id").alias("inviter_id"), F.col("invited_dt").alias("before"))
    linked = invitations.join(earlier, "inviter_id", "left")
    goes_on = F.col("before") < F.col("invited_dt")
    # ``last`` is the farthest invited user reached, ``steps`` the invitations between.
    pointers = linked.select(
        "user_id",
        F.when(goes_on, F.col("inviter_id")).otherwise(F.col("user_id")).alias("last"),
        F.when(goes_on, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("steps"),
        (~F.coalesce(goes_on, F.lit(False))).alias("done"),
    ).checkpoint()
    finished = []
    while True:
        finished.append(pointers.where("done"))
        open_ones = pointers.where(~F.col("done"))
        if open_ones.isEmpty():
            break
        reached = _union(finished).unionByName(open_ones)
        onward = reached.select(F.col("user_id").alias("last"), F.col("last").alias("next"), F.col("steps").alias("more"), F.col("done").alias("ends"))
        pointers = open_ones.join(onward, "last").select(
            "user_id", F.col("next").alias("last"), (F.col("steps") + F.col("more")).alias("steps"), F.col("ends").alias("done")
        ).checkpoint()
    starts = invitations.select(F.col("user_id").alias("last"), F.col("inviter_id").alias("origin_id"))
    chains = _union(finished).join(starts, "last").select("user_id", "origin_id", (F.col("steps") + 1).alias("steps"))
    return invitations.join(chains, "user_id").select("user_id", "inviter_id", "invited_dt", "origin_id", "steps")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
