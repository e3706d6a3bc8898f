"""VIN data-quality reports: defect classes, check digits and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfx.functions.vin import canonical_vin, expected_check_digit, is_well_formed, vin_class

VIN = "vin_number"


def _rows_per_vin(incidents: DataFrame) -> DataFrame:
    """Distinct raw VINs with their row counts; the first step of every report here.

    Reducing to one row per spelling before anything else keeps the later
    stages small and turns a hot placeholder VIN into a single counter.
    """
    return incidents.groupBy(VIN).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def vin_quality_report(incidents: DataFrame) -> DataFrame:
    """Rows and distinct VINs per VIN defect class."""
    per_vin = _rows_per_vin(incidents)
    return (
        per_vin.groupBy(vin_class(F.col(VIN)).alias("vin_class"))
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.count(VIN).cast("bigint").alias("n_vins"),
        )
    )


def vin_check_digit_validation(incidents: DataFrame) -> DataFrame:
    """Expected against actual check digit of every distinct well-formed VIN."""
    per_vin = _rows_per_vin(incidents).where(is_well_formed(F.col(VIN)))
    checked = per_vin.select(
        VIN,
        expected_check_digit(F.col(VIN)).alias("expected_check"),
        F.substring(VIN, 9, 1).alias("actual_check"),
        "n_rows",
    )
    return checked.select(
        VIN,
        "expected_check",
        "actual_check",
        (F.col("expected_check") == F.col("actual_check")).alias("valid"),
        "n_rows",
    )


def vin_variant_clusters(incidents: DataFrame) -> DataFrame:
    """Canonical VINs written in at least two raw spellings."""
    per_vin = _rows_per_vin(incidents.where(F.col(VIN).isNotNull()))
    return (
        per_vin.groupBy(canonical_vin(F.col(VIN)).alias("canonical_vin"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_variants"),
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.sort_array(F.collect_list(VIN)).alias("variants"),
        )
        .where(F.col("n_variants") >= 2)
    )
