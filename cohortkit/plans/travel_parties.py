"""Whole travelling parties, also where relatives hold separate tickets.

Passengers with one ticket are one party from the start, so tickets are the
vertices of the graph. Two tickets are linked if passengers with the same
surname and cabin hold them. That leaves one link per family and further
ticket, however many people share a ticket or a cabin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.operators.components import connected_components
from cohortkit.operators.lookup import attach_by_key
from cohortkit.plans import features as ft
from cohortkit.session import stored


def ticket_links(rows: DataFrame) -> DataFrame:
    """Links (a, b) between tickets that one family in one cabin holds; no surname or no cabin links nobody."""
    families = rows.where("last_name is not null and Cabin != ''").select("last_name", "Cabin", "ticket_key").distinct()
    first = families.groupBy("last_name", "Cabin").agg(F.min("ticket_key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return families.join(first, ["last_name", "Cabin"]).select(F.col("ticket_key").alias("a"), F.col("first").alias("b"))


def parties_of_tickets(rows: DataFrame) -> DataFrame:
    """Per ticket: its holders, and the party they belong to with its size and distinct tickets.

    Counting goes in two steps, people per ticket and tickets per party, so
    neither a common ticket nor a large party is held in one task.
    """
    tickets = rows.groupBy("ticket_key").agg(F.count(F.lit(1)).alias("holders"), F.min("PassengerId").alias("first_id"))
    components = connected_components(ticket_links(rows))
    placed = tickets.join(components, tickets["ticket_key"] == components["vertex"], "left")
    placed = stored(placed.select("ticket_key", "holders", "first_id", F.coalesce("component", "ticket_key").alias("component")), "party-tickets")
    parties = placed.groupBy("component").agg(
        F.min("first_id").alias("party_id"), F.sum("holders").alias("party_size"), F.count(F.lit(1)).alias("n_tickets"),
    )
    together = attach_by_key(placed, parties, ["component"], weight="n_tickets", values=["party_id", "party_size", "n_tickets"])
    return together.drop("component", "first_id")


def travelling_parties(passengers: DataFrame) -> DataFrame:
    """party_id (its smallest PassengerId), party_size and n_tickets of every passenger.

    Passengers without a ticket text count as holders of one ticket, as in the
    ticket group sizes.
    """
    # A text for every ticket: a missing one differs from an empty one.
    key = F.coalesce(F.concat(F.lit("="), "Ticket"), F.lit("")).alias("ticket_key")
    rows = stored(ft.with_surname(passengers).select("PassengerId", "last_name", "Cabin", key), "party-rows")
    parties = stored(parties_of_tickets(rows), "parties")
    attached = attach_by_key(rows, parties, ["ticket_key"], weight="holders", values=["party_id", "party_size", "n_tickets"])
    return attached.select("PassengerId", "party_id", "party_size", "n_tickets")


def travel_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travelling party of every stored passenger."""
    return travelling_parties(ft.load_combined(spark, data_dir, ["Name", "Ticket", "Cabin"]))
