"""Records that belong to one person although they carry different ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.components import connected_components


def _name(column: str) -> Column:
    """A name in lower case without surrounding white space; NULL when nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", "")), F.lit(""))


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """``patient_id``, ``person_id`` and ``records`` of every record that shares its person with another.

    Two records match when their ``ssn`` hold the same nine digits, or when first name, last name and date of
    birth are all equal.  Matches chain, so a person who changed name and number one after the other is still
    found.  NULL, blank names and incomplete numbers match nothing; rows without an id are left out, and rows
    that repeat an id are one record.  ``person_id`` is the smallest id of the person's records.

    Each record is linked with the smallest id that shares its number or name, never with all of them, so a
    number that very many records carry gives one link per record.
    """
    digits = F.regexp_replace("ssn", "[^0-9]", "")
    born = F.col("date_of_birth").cast("string")
    keys = F.array(F.when(F.length(digits) == 9, digits),
                   F.concat(_name("first_name"), F.lit("\n"), _name("last_name"), F.lit("\n"), born))
    held = patients.where(F.col("patient_id").isNotNull()).select("patient_id", F.explode(F.array_compact(keys)).alias("key"))
    smallest = held.groupBy("key").agg(F.min("patient_id").alias("first_id"))
    people = connected_components(held.join(smallest, "key"), "patient_id", "first_id")
    sizes = people.groupBy("component").agg(F.count("*").alias("records"))
    return people.join(sizes, "component").select(F.col("node").alias("patient_id"), F.col("component").alias("person_id"), "records")
