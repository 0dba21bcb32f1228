"""Member records that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.operators.components import connected_components
from cratedig.operators.relational import salted_join


def _alike(text: str) -> Column:
    return F.lower(F.trim(text))


def same_person(member_feed: DataFrame) -> DataFrame:
    """(username, person, n_usernames): usernames joined by links to at least one other one.

    Usernames are linked if they, or any of their emails, are equal but for case and outer spaces.
    Everyone who shares a name or an email is linked to the smallest username that has it, so
    an email of very many members gives as many links as members, not all their pairs.
    """
    members = member_feed.select("username", "email").where("username is not null").distinct()
    emails = members.select("username", F.lit("email").alias("kind"), _alike("email").alias("key")).where("key <> ''")
    keys = members.select("username", F.lit("name").alias("kind"), _alike("username").alias("key")).distinct().unionByName(emails.distinct())
    hubs = keys.groupBy("kind", "key").agg(F.min("username").alias("hub"))
    links = salted_join(keys, hubs, ["kind", "key"], ["username"]).where("hub <> username").select(F.col("username").alias("a"), F.col("hub").alias("b"))
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n_usernames"))
    return salted_join(found, sizes, ["component"], ["node"]).select(F.col("node").alias("username"), F.col("component").alias("person"), "n_usernames")


# Reference SQL (DuckDB dialect) by repeated spreading of the smallest username.
SAME_PERSON_SQL = """
WITH RECURSIVE keys AS (
    SELECT DISTINCT username, 'n' || lower(trim(username, ' ')) AS key FROM member_feed WHERE username IS NOT NULL
    UNION SELECT username, 'e' || lower(trim(email, ' ')) FROM member_feed WHERE username IS NOT NULL AND trim(email, ' ') <> ''
),
links AS (SELECT DISTINCT a.username AS a, b.username AS b FROM keys a JOIN keys b USING (key)),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS username, min(b) AS person, count(*) AS n_usernames FROM reached GROUP BY a HAVING count(*) > 1
"""
