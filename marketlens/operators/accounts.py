"""Accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import clean
from marketlens.functions import sql as q
from marketlens.functions.components import connected_components
from marketlens.functions.frames import look_up
from marketlens.sources.tables import Marketplace

#: Cells that stand for a missing value, upper-cased.
MISSING = ("", "N/A", "NA", "NULL", "NAN")


def merge_member_accounts(ds: Marketplace) -> DataFrame:
    """The person behind every account: accounts that share a username, phone or e-mail, directly or in a chain.

    Every account links to the smallest one with the same value, so a value
    that very many accounts share gives one link per account.  E-mail addresses
    ignore case.  ``person_id`` is the person's smallest account id, and an
    account without links is a person of its own.
    """
    ds.require("members")
    contacts = F.array(F.concat(F.lit("u:"), clean("username")), F.concat(F.lit("p:"), clean("phone")),
                       F.concat(F.lit("e:"), F.lower(clean("email"))))
    held = (ds.members.select("id", F.explode(contacts).alias("contact"))
            .where(~F.upper(F.substring("contact", 3, 1 << 30)).isin(*MISSING)).distinct())
    shared = held.groupBy("contact").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    links = look_up(held, shared, "contact").where("first_id < id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    people = (ds.members.select("id").distinct().join(groups, "id", "left")
              .select(F.col("id").alias("member_id"), F.coalesce("component", "id").alias("person_id")))
    sizes = groups.groupBy(F.col("component").alias("person_id")).agg(F.count(F.lit(1)).alias("accounts"))
    return people.join(sizes, "person_id", "left").select("member_id", "person_id", F.coalesce("accounts", F.lit(1)).alias("accounts"))


_CONTACTS_SQL = " UNION ".join(
    f"SELECT id, '{kind}' || {value} AS contact FROM members WHERE upper({value}) NOT IN {MISSING}"
    for kind, value in (("u", q.t("username")), ("p", q.t("phone")), ("e", f"lower({q.t('email')})")))

MERGE_MEMBER_ACCOUNTS_SQL = f"""
WITH RECURSIVE h AS ({_CONTACTS_SQL}), s AS (SELECT contact, min(id) AS low FROM h GROUP BY 1 HAVING count(*) > 1),
l AS (SELECT id AS a, low AS b FROM h JOIN s USING (contact) UNION SELECT low, id FROM h JOIN s USING (contact)),
r AS (SELECT DISTINCT id, id AS low FROM members UNION SELECT l.b, r.low FROM r JOIN l ON l.a = r.id WHERE r.low < l.b),
p AS (SELECT id AS member_id, min(low) AS person_id FROM r GROUP BY 1)
SELECT member_id, person_id, count(*) OVER (PARTITION BY person_id)::BIGINT AS accounts FROM p
"""
