"""Joins of many rows with facts about their keys, where a few keys may hold
most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.graph import settled

BROADCAST_KEYS = 200_000


def with_facts(rows: DataFrame, facts: DataFrame, key: str, held: str, most: int = BROADCAST_KEYS) -> DataFrame:
    """Left-join ``rows`` with ``facts``, which has one row per ``key`` and
    the number of rows that the key holds in column ``held``.

    Up to ``most`` facts are broadcast.  Of more, only the keys that hold more
    than their share are: fewer than ``most`` can.  The others are shuffled,
    and none of them holds enough rows to burden a task.  Missing keys find
    no facts.
    """
    facts = settled(facts)
    keys, total = facts.agg(F.count("*"), F.coalesce(F.sum(held), F.lit(0))).first()
    if keys <= most:
        return rows.join(F.broadcast(facts.drop(held)), key, "left")
    often = F.col(held) > int(total) // most
    hot = facts.where(often).drop(held)
    cold = facts.where(~often).drop(held)
    return (rows.join(F.broadcast(hot), key).unionByName(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(cold, key, "left")))
