"""Merging organizations that were created more than once under one name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions import sums
from carbontally.operators.joins import join_dimension
from carbontally.operators.totals import KEY


def merges(organization: DataFrame) -> DataFrame:
    """Which organization (``org_id``) goes into which (``new_id``), the smallest id of its name.

    Names are compared without outer white space, with inner runs of it as one
    space, and in lower case. Missing and blank names match nothing.
    """
    name = F.lower(F.trim(F.regexp_replace("name", r"\s+", " ")))
    named = organization.select("id", name.alias("same_name")).where("same_name <> ''")
    first = named.groupBy("same_name").agg(F.min("id").alias("new_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return join_dimension(named, first, "same_name").where("id <> new_id").select(F.col("id").alias("org_id"), "new_id")


def added_totals(totals: DataFrame) -> DataFrame:
    """One row for each organization and month, equal ones added up."""
    return totals.groupBy(*KEY).agg(*sums.sum_parts("total_emissions")).select(*KEY, sums.parts_to_double().alias("total_emissions"))


def merged_organizations(organization: DataFrame, merged: DataFrame, emission: DataFrame, totals: DataFrame) -> DataFrame:
    """Each remaining organization with what was merged into it and what it now holds."""
    joined = merged.groupBy(F.col("new_id").alias("id")).agg(F.count("*").alias("merged"))
    events = emission.groupBy(F.col("organization_id").alias("id")).agg(F.count("*").alias("raw_events"))
    months = totals.groupBy(F.col("organization_id").alias("id")).agg(F.count("*").alias("total_months"), *sums.sum_parts("total_emissions"))
    held = organization.join(joined, "id", "left").join(events, "id", "left").join(months, "id", "left")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    return held.select("id", "name", count("merged"), count("raw_events"), count("total_months"),
                       F.coalesce(sums.parts_to_double(), F.lit(0.0)).alias("total_emissions"))
