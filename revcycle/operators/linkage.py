"""Cross-hospital patient matching by chaining shared identifiers.

Two records link when they share a normalized SSN (at least 9 digits) and a
birth date, or a normalized phone (at least 10 digits) and a last name. Instead
of pairing records inside each block (quadratic in the block size), every
record is joined to the identifier nodes it carries, and connected components of
that record-identifier graph are found by iterative minimum-label propagation:
each identifier takes the smallest label of its records, each record the
smallest label of its identifiers. The minimum is a partial aggregate, so an
identifier shared by a huge number of records is reduced map-side. After each
propagation step every record also takes its label's own label (pointer
jumping), so a long chain of links collapses in a number of rounds that grows
with the logarithm of its length rather than with the length. Labels only ever
decrease to record IDs of the same component, so the loop ends without a round
limit. Labels are checkpointed each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import digits_only


def identifier_edges(patients: DataFrame, record: str = "unified_patient_id") -> DataFrame:
    """(record, identifier) pairs for every linking identifier a record carries."""
    ssn = digits_only("ssn")
    phone = digits_only("phonenumber")
    last = F.lower(F.trim(F.col("lastname")))
    by_ssn = F.when(
        (F.char_length(ssn) >= 9) & F.col("dateofbirth").isNotNull(),
        F.concat(F.lit("S|"), ssn, F.lit("|"), F.col("dateofbirth").cast("string")),
    )
    by_phone = F.when(
        (F.char_length(phone) >= 10) & last.isNotNull() & (last != ""),
        F.concat(F.lit("P|"), phone, F.lit("|"), last),
    )
    return (
        patients.select(F.col(record).alias("record"), F.explode(F.array(by_ssn, by_phone)).alias("ident"))
        .where(F.col("ident").isNotNull())
        .distinct()
    )


def connected_groups(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Group of each record: the smallest record ID of its connected component."""
    # The edges are read by every round: materialize them once.
    edges = edges.checkpoint(eager=True)
    # First step without a join: each record takes the smallest record sharing
    # one of its identifiers (itself included), which already settles every
    # component whose records all share one identifier.
    ident_min = edges.groupBy("ident").agg(F.min("record").alias("label"))
    labels = (
        edges.join(ident_min, "ident").groupBy("record").agg(F.min("label").alias("label"))
    ).checkpoint(eager=True)
    while True:
        ident_label = (
            edges.join(labels, "record").groupBy("ident").agg(F.min("label").alias("label"))
        )
        record_label = (
            edges.join(ident_label, "ident").groupBy("record").agg(F.min("label").alias("best"))
        )
        stepped = (
            labels.join(record_label, "record", "left")
            .select(
                "record",
                F.col("label").alias("old"),
                F.least(F.col("label"), F.coalesce(F.col("best"), F.col("label"))).alias("label"),
            )
            .checkpoint(eager=True)
        )
        # Pointer jumping: a record's label is itself a record of the same
        # component, whose label may already be smaller.
        hop = stepped.select(F.col("record").alias("via"), F.col("label").alias("hop"))
        updated = (
            stepped.join(hop, stepped["label"] == hop["via"], "left")
            .select(
                "record",
                F.least(F.col("label"), F.coalesce(F.col("hop"), F.col("label"))).alias("label"),
                "old",
            )
            .withColumn("moved", F.col("label") < F.col("old"))
            .checkpoint(eager=True)
        )
        labels = updated.select("record", "label")
        if updated.where(F.col("moved")).isEmpty():
            break
    all_records = records.select(F.col("unified_patient_id").alias("record")).distinct()
    grouped = all_records.join(labels, "record", "left").select(
        F.col("record").alias("unified_patient_id"),
        F.coalesce(F.col("label"), F.col("record")).alias("group_id"),
    )
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("unified_patient_id", "group_id", "group_size")


MASTER_COLUMNS = (
    "firstname",
    "lastname",
    "middlename",
    "gender",
    "dateofbirth",
    "ssn",
    "phonenumber",
    "address",
    "email",
    "insurance",
)


def master_records(patients: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per person: each column's value from the latest record that has one.

    Blank texts count as missing; records of the same date go by their ID.
    """
    kinds = dict(patients.dtypes)
    latest = F.struct((-F.unix_micros(F.col("modifieddate").cast("timestamp"))).alias("age"), F.col("unified_patient_id"))

    def freshest(c: str):
        given = F.trim(F.col(c)) != "" if kinds[c] == "string" else F.col(c).isNotNull()
        return F.min_by(c, F.when(given, latest)).alias(c)

    return (
        patients.join(groups.select("unified_patient_id", "group_id"), "unified_patient_id")
        .groupBy(F.col("group_id").alias("person_id"))
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.count_distinct("source_hospital").alias("hospital_count"),
            *[freshest(c) for c in MASTER_COLUMNS],
        )
    )
