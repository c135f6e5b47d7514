"""Patient identity clusters: connected components over shared phones and emails.

Links are built without pairing the members of a group: every patient sharing
a phone number (or a normalised email) is linked to the smallest patient of
that group, a star with one edge per member. Connected components of these links
are the clusters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaxflow.operators.components import connected_components
from vaxflow.sources.parquet import Tables


def star_edges(members: DataFrame, group: str, node: str) -> DataFrame:
    """Edges ``(src, dst)`` linking each member of a group to the group's smallest member."""
    pairs = members.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    hub = pairs.groupBy(group).agg(F.min(node).alias("_hub"))
    return (pairs.join(hub, group).where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))


def email_key(email: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def patient_identity_clusters(t: Tables) -> DataFrame:
    """PatientId, ClusterId (smallest PatientId of the cluster) and ClusterSize."""
    patients = t["patients"]
    nodes = patients.select(F.col("PatientId").alias("node")).where(F.col("node").isNotNull()).distinct()
    phones = (t["patient_phones"].select("PatientId", "PhoneNumber")
              .join(nodes.withColumnRenamed("node", "PatientId"), "PatientId", "left_semi"))
    emails = patients.select("PatientId", email_key(F.col("Email")).alias("_email"))
    edges = star_edges(phones, "PhoneNumber", "PatientId").unionByName(star_edges(emails, "_email", "PatientId"))
    comp = nodes.join(connected_components(edges), "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("ClusterSize"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("PatientId"), F.col("component").alias("ClusterId"), "ClusterSize"))


# Expected-result SQL (DuckDB) for patient_identity_clusters: a recursive walk
# from every patient over shared phones and emails.
PATIENT_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
nodes AS (SELECT DISTINCT PatientId AS node FROM patients WHERE PatientId IS NOT NULL),
members AS (SELECT DISTINCT 'p' || PhoneNumber AS g, PatientId AS node FROM patient_phones
            WHERE PhoneNumber IS NOT NULL AND PatientId IN (SELECT node FROM nodes)
            UNION SELECT DISTINCT 'e' || lower(regexp_replace(Email, '^\\s+|\\s+$', '', 'g')), PatientId
            FROM patients WHERE Email IS NOT NULL AND PatientId IS NOT NULL),
links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM members a JOIN members b ON a.g = b.g),
walk(start, node) AS (SELECT node, node FROM nodes
                      UNION SELECT w.start, l.dst FROM walk w JOIN links l ON l.src = w.node),
comp AS (SELECT start AS PatientId, min(node) AS ClusterId FROM walk GROUP BY start)
SELECT PatientId, ClusterId, count(*) OVER (PARTITION BY ClusterId) AS ClusterSize FROM comp
"""
