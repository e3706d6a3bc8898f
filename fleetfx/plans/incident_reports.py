"""Incident reports over the ``vehicle_incidents`` and ``incident_csv`` tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<table>.parquet`` and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfx.operators import incidents as inc
from fleetfx.operators import sketches, vin_quality
from fleetfx.sources import incident_csv
from fleetfx.sources.tables import read_table


def _incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "vehicle_incidents")


def accidents_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows per vehicle, labelled make-year by the vehicle's donor; labels repeat across vehicles."""
    return inc.accidents_per_vehicle(_incidents(spark, tables_dir))


def accidents_by_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-vehicle accident report summed per make-year label."""
    return inc.accidents_by_make_year(accidents_per_vehicle(spark, tables_dir))


def vehicle_donor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's donor: its complete record with the smallest incident_id."""
    return inc.vehicle_donors(_incidents(spark, tables_dir))


def propagate_make_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every usable vehicle, make and year replaced by the donor's."""
    return inc.propagate_make_year(_incidents(spark, tables_dir))


def resolved_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles with a usable donor, their make, year and record count."""
    return inc.resolved_vehicles(_incidents(spark, tables_dir))


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each VIN's records as one sorted list."""
    return inc.vehicle_history(_incidents(spark, tables_dir))


def accident_rate_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable vehicles, their accidents and accidents per vehicle, per donor make."""
    return inc.accident_rate_by_make(_incidents(spark, tables_dir))


def conflicting_donors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs whose complete records disagree on (make, year), with the donor that wins."""
    return inc.conflicting_donors(_incidents(spark, tables_dir))


def accidents_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident rows and distinct VINs per month of the incident date."""
    return inc.accidents_by_month(_incidents(spark, tables_dir))


def make_model_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct make, model and year combinations with their VINs and date span."""
    return inc.make_model_catalog(_incidents(spark, tables_dir))


def top_vehicles_by_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten VINs with the most accident rows."""
    return inc.top_vehicles_by_accidents(_incidents(spark, tables_dir), k=10)


def incident_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct full incident row."""
    return inc.incident_dedup(_incidents(spark, tables_dir))


def incident_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident ids that occur with different contents, such as corrected redeliveries."""
    return inc.incident_id_conflicts(_incidents(spark, tables_dir))


def time_to_first_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each VIN's first sale to its first accident on or after it."""
    return inc.time_to_first_accident(_incidents(spark, tables_dir))


def vehicle_incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated record with its VIN's previous record and the days between."""
    return inc.vehicle_incident_timeline(_incidents(spark, tables_dir))


def repair_after_accident(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accident with its VIN's first repair within thirty days."""
    return inc.repair_after_accident(_incidents(spark, tables_dir), horizon_days=30)


def vin_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct VINs per VIN defect class."""
    return vin_quality.vin_quality_report(_incidents(spark, tables_dir))


def vin_check_digit_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected against written check digit of every well-formed VIN."""
    return vin_quality.vin_check_digit_validation(_incidents(spark, tables_dir))


def vin_variant_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs written in several spellings that differ only in case or surrounding spaces."""
    return vin_quality.vin_variant_clusters(_incidents(spark, tables_dir))


def distinct_vehicles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct VINs per make, from mergeable sketches."""
    return sketches.distinct_vins_per_make(_incidents(spark, tables_dir))


def heavy_hitter_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """VINs holding at least 1% of all rows, found in one bounded pass."""
    return sketches.heavy_hitters(_incidents(spark, tables_dir), "vin_number", share=0.01)


SAMPLE_SEED = 20240901


def incident_sample_by_type(spark: SparkSession, tables_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample: a tenth of accidents, one in a hundred of other rows."""
    rows = _incidents(spark, tables_dir)
    return sketches.stratified_sample(rows, F.col("incident_type"), {"A": 0.1}, 0.01, seed)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incident_csv")


def incidents_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed incidents of every valid line of the stored incident CSV files."""
    return incident_csv.parse_incident_lines(_lines(spark, tables_dir))


def incident_csv_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of incident CSV lines that do not parse."""
    return incident_csv.incident_line_rejects(_lines(spark, tables_dir))


def incidents_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record as its VIN and a struct of the other seven fields."""
    return inc.incidents_keyed(_incidents(spark, tables_dir))


def donor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that can donate make and year."""
    return inc.donor_rows(_incidents(spark, tables_dir))


def accident_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of type exactly A."""
    return inc.accident_rows(_incidents(spark, tables_dir))


def make_year_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The make-year label of every usable vehicle."""
    return inc.make_year_labels(_incidents(spark, tables_dir))


def accident_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accident report as make_year,accident_count text lines."""
    return inc.accident_report_lines(accidents_per_vehicle(spark, tables_dir))


def incident_make_year_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose later complete records disagree with the donor's make and year."""
    return inc.make_year_drift(_incidents(spark, tables_dir))


def vehicle_ownership_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans between consecutive sale dates of each VIN, with the accidents and repairs inside."""
    return inc.vehicle_ownership_spans(_incidents(spark, tables_dir))


def accident_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make, the share of vehicles still free of accidents by days since first sale."""
    return inc.accident_free_survival(_incidents(spark, tables_dir))
