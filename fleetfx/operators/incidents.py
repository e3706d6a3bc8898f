"""Vehicle incident analytics built on the make/year donor rule.

A vehicle is a group of rows with the same ``vin_number`` exactly as written;
all null VINs form one group.  Its *donor* is the row with the smallest
``incident_id`` among rows carrying both ``make`` and ``year`` (ties go to the
smallest make, then year).  The donor's make and year stand for every record of
the vehicle, even records with values of their own.  A vehicle whose donor has
make ``''`` or year ``0`` is unusable and is dropped; a later donor is not
tried.

Every operator here is one or two aggregations with map-side partial
aggregation, so a placeholder VIN that holds a large share of all rows costs a
few partial-aggregate rows per task instead of one overloaded reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetfx.schemas import INCIDENT_COLUMNS

VIN = "vin_number"


def is_accident(type_col: str | Column = "incident_type") -> Column:
    """Type exactly ``A``; case and surrounding spaces matter, null is not an accident."""
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c == F.lit("A"), F.lit(False))


def is_repair(type_col: str | Column = "incident_type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c == F.lit("R"), F.lit(False))


def is_sale(type_col: str | Column = "incident_type") -> Column:
    c = F.col(type_col) if isinstance(type_col, str) else type_col
    return F.coalesce(c == F.lit("I"), F.lit(False))


def donor_candidate() -> Column:
    """A record can donate when it carries both make and year."""
    return F.col("make").isNotNull() & F.col("year").isNotNull()


def donor_agg() -> Column:
    """Aggregate picking the donor as ``struct(incident_id, make, year)``.

    ``min`` over a struct orders by incident_id, then make, then year, which is
    exactly the donor order; rows that cannot donate contribute null and are
    ignored.  The state per group is one struct, so the aggregate is partial.
    """
    return F.min(F.when(donor_candidate(), F.struct("incident_id", "make", "year")))


def usable_donor(donor: Column) -> Column:
    """A donor is usable when it exists and has make not ``''`` and year not 0."""
    return donor.isNotNull() & (donor["make"] != F.lit("")) & (donor["year"] != F.lit(0))


def make_year_label(make: Column, year: Column) -> Column:
    """``make-year`` label, e.g. ``Alder-2003``."""
    return F.concat(make, F.lit("-"), year.cast("string"))


def vehicle_donors(incidents: DataFrame) -> DataFrame:
    """One row per vehicle that has a donor: vin_number, donor_incident_id, make, year.

    Make ``''`` and year 0 are kept here; callers decide usability.
    """
    return (
        incidents.where(donor_candidate())
        .groupBy(VIN)
        .agg(F.min(F.struct("incident_id", "make", "year")).alias("d"))
        .select(
            VIN,
            F.col("d.incident_id").alias("donor_incident_id"),
            F.col("d.make").alias("make"),
            F.col("d.year").alias("year"),
        )
    )


def _vehicle_summary(incidents: DataFrame) -> DataFrame:
    """Per vehicle: donor struct, accident count and record count, in one aggregation."""
    return incidents.groupBy(VIN).agg(
        donor_agg().alias("donor"),
        F.count_if(is_accident()).alias("n_accidents"),
        F.count(F.lit(1)).alias("n_records"),
    )


def accidents_per_vehicle(incidents: DataFrame) -> DataFrame:
    """Accident count per vehicle, labelled by the donor's ``make-year``.

    One row per usable vehicle with at least one accident; labels repeat when
    vehicles share a make and year.  The plan is a single exchange on VIN
    with partial aggregation on both sides.
    """
    summary = incidents.select(VIN, "incident_id", "incident_type", "make", "year")
    summary = _vehicle_summary(summary)
    return summary.where(usable_donor(F.col("donor")) & (F.col("n_accidents") > 0)).select(
        make_year_label(F.col("donor.make"), F.col("donor.year")).alias("make_year"),
        F.col("n_accidents").cast("bigint").alias("accident_count"),
    )


def accidents_by_make_year(report: DataFrame) -> DataFrame:
    """Merge the per-vehicle report into one row per label."""
    return report.groupBy("make_year").agg(
        F.sum("accident_count").cast("bigint").alias("accident_count")
    )


def resolved_vehicles(incidents: DataFrame) -> DataFrame:
    """Vehicles with a usable donor: vin_number, make, year, n_records."""
    summary = _vehicle_summary(incidents.select(VIN, "incident_id", "incident_type", "make", "year"))
    return summary.where(usable_donor(F.col("donor"))).select(
        VIN,
        F.col("donor.make").alias("make"),
        F.col("donor.year").alias("year"),
        F.col("n_records").cast("bigint").alias("n_records"),
    )


def propagate_make_year(incidents: DataFrame) -> DataFrame:
    """Every record of every usable vehicle, with make and year replaced by the donor's.

    The donors are a per-VIN aggregate joined back with a null-safe equality,
    so null VINs match as one group.  Adaptive execution sizes the join: it
    broadcasts the donor side only when its measured size is small, and it
    splits the partition of a hot VIN (a placeholder) across tasks.
    """
    donors = (
        vehicle_donors(incidents)
        .where((F.col("make") != F.lit("")) & (F.col("year") != F.lit(0)))
        .select(
            F.col(VIN).alias("donor_vin"),
            F.col("make").alias("donor_make"),
            F.col("year").alias("donor_year"),
        )
    )
    joined = incidents.join(donors, incidents[VIN].eqNullSafe(donors["donor_vin"]), "inner")
    return joined.select(
        "incident_id",
        "incident_type",
        VIN,
        F.col("donor_make").alias("make"),
        "model",
        F.col("donor_year").alias("year"),
        "incident_date",
        "description",
    )


RECORD_FIELDS = [c for c in INCIDENT_COLUMNS if c != VIN]


def vehicle_history(incidents: DataFrame) -> DataFrame:
    """One row per VIN with all its records, sorted by incident_id then the other fields.

    The output row of a VIN holds all of its records by definition, so one
    VIN's list is built by one task; ``collect_list`` still runs partially on
    the map side.
    """
    return incidents.groupBy(VIN).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.sort_array(F.collect_list(F.struct(*RECORD_FIELDS))).alias("records"),
    )


def accident_rate_by_make(incidents: DataFrame) -> DataFrame:
    """Per donor make: usable vehicles, their accidents, and accidents per vehicle."""
    summary = _vehicle_summary(incidents.select(VIN, "incident_id", "incident_type", "make", "year"))
    return (
        summary.where(usable_donor(F.col("donor")))
        .groupBy(F.col("donor.make").alias("make"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_vehicles"),
            F.sum("n_accidents").cast("bigint").alias("n_accidents"),
        )
        .withColumn("accidents_per_vehicle", F.col("n_accidents") / F.col("n_vehicles"))
    )


def conflicting_donors(incidents: DataFrame) -> DataFrame:
    """VINs whose complete records disagree on (make, year), with the donor that wins."""
    pairs = (
        incidents.where(F.col(VIN).isNotNull() & donor_candidate())
        .groupBy(VIN, "make", "year")
        .agg(F.min("incident_id").alias("first_id"))
    )
    return (
        pairs.groupBy(VIN)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_pairs"),
            F.min(F.struct("first_id", "make", "year")).alias("d"),
        )
        .where(F.col("n_pairs") >= 2)
        .select(
            VIN,
            "n_pairs",
            F.col("d.make").alias("donor_make"),
            F.col("d.year").alias("donor_year"),
        )
    )


def accidents_by_month(incidents: DataFrame) -> DataFrame:
    """Accidents and distinct VINs per ``yyyy-MM`` of the incident date."""
    return (
        incidents.where(is_accident() & F.col("incident_date").isNotNull())
        .groupBy(F.date_format("incident_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_accidents"),
            F.count_distinct(VIN).cast("bigint").alias("n_vins"),
        )
    )


def make_model_catalog(incidents: DataFrame) -> DataFrame:
    """Distinct (make, model, year) combinations with their spread over VINs and dates."""
    return (
        incidents.where(F.col("make").isNotNull())
        .groupBy("make", "model", "year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct(VIN).cast("bigint").alias("n_vins"),
            F.min("incident_date").alias("first_date"),
            F.max("incident_date").alias("last_date"),
        )
    )


def top_vehicles_by_accidents(incidents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` VINs with the most accident rows, ranked 1..k (ties by VIN)."""
    counts = (
        incidents.where(F.col(VIN).isNotNull() & is_accident())
        .groupBy(VIN)
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_accidents"))
    )
    order = [F.desc("n_accidents"), F.asc(VIN)]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), VIN, "n_accidents"
    )


def incident_dedup(incidents: DataFrame) -> DataFrame:
    """One row per distinct full row (nulls equal to nulls)."""
    return incidents.distinct()


def incident_id_conflicts(incidents: DataFrame) -> DataFrame:
    """Incident ids that occur with at least two different full rows.

    Rows are hashed on incident_id once; both the count of distinct full
    rows and the count per id then run inside that partitioning.
    """
    by_id = incidents.repartition("incident_id")
    versions = by_id.groupBy(*INCIDENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("incident_id")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        )
        .where(F.col("n_versions") >= 2)
    )


def time_to_first_accident(incidents: DataFrame) -> DataFrame:
    """Days from each VIN's first sale to its first accident on or after that sale."""
    dated = incidents.where(F.col(VIN).isNotNull() & F.col("incident_date").isNotNull()).select(
        VIN, "incident_type", "incident_date"
    )
    sales = (
        dated.where(is_sale())
        .groupBy(VIN)
        .agg(F.min("incident_date").alias("first_sale_date"))
    )
    # One row per VIN and day, so a VIN with very many records joins few.
    accidents = dated.where(is_accident()).select(VIN, F.col("incident_date").alias("acc_date")).distinct()
    joined = accidents.join(sales, VIN).where(F.col("acc_date") >= F.col("first_sale_date"))
    return (
        joined.groupBy(VIN, "first_sale_date")
        .agg(F.min("acc_date").alias("first_accident_date"))
        .select(
            VIN,
            "first_sale_date",
            "first_accident_date",
            F.datediff("first_accident_date", "first_sale_date").alias("days_to_accident"),
        )
    )


def vehicle_incident_timeline(incidents: DataFrame) -> DataFrame:
    """Each dated record with the VIN's previous record and the days between them.

    Records are ordered per VIN by (incident_date, incident_id).  The window
    is partitioned by VIN *and date*, so even a placeholder VIN holding a
    large share of all rows spreads over one task per day; the first record
    of a day takes its predecessor from a small per-(VIN, day) table.
    """
    base = incidents.where(F.col(VIN).isNotNull() & F.col("incident_date").isNotNull()).select(
        "incident_id", "incident_type", VIN, "incident_date"
    )
    day = Window.partitionBy(VIN, "incident_date").orderBy("incident_id", "incident_type")
    within = base.select(
        "incident_id",
        VIN,
        "incident_type",
        "incident_date",
        F.row_number().over(day).alias("rn"),
        F.lag("incident_id").over(day).alias("lag_id"),
    )
    day_last = base.groupBy(VIN, "incident_date").agg(F.max("incident_id").alias("last_id"))
    vin_days = Window.partitionBy(VIN).orderBy("incident_date")
    prev_day = day_last.select(
        VIN,
        "incident_date",
        F.lag("last_id").over(vin_days).alias("prev_day_id"),
        F.lag("incident_date").over(vin_days).alias("prev_day_date"),
    )
    joined = within.join(prev_day, [VIN, "incident_date"])
    first = F.col("rn") == 1
    prev_id = F.when(first, F.col("prev_day_id")).otherwise(F.col("lag_id"))
    prev_date = F.when(first, F.col("prev_day_date")).otherwise(F.col("incident_date"))
    return joined.select(
        "incident_id",
        VIN,
        "incident_type",
        "incident_date",
        prev_id.alias("prev_incident_id"),
        prev_date.alias("prev_date"),
        F.datediff("incident_date", prev_date).alias("gap_days"),
    )


def repair_after_accident(incidents: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Each accident with the VIN's first repair dated within ``horizon_days`` after it.

    Exact repeats count once.  Instead of pairing every accident with every
    repair of its VIN (quadratic for a placeholder VIN), events are placed in
    (VIN, period) partitions of ``horizon_days`` days; each repair is copied
    into its own period and the one before, so an accident's partition holds
    every repair that could match.  A running window over the reversed order
    then finds the next repair in one pass.
    """
    keep = F.col(VIN).isNotNull() & F.col("incident_date").isNotNull()
    rows = incidents.where(keep & (is_accident() | is_repair()))
    period = F.floor(F.unix_date("incident_date") / F.lit(horizon_days)).cast("bigint")
    others = [c for c in INCIDENT_COLUMNS if c not in (VIN, "incident_date", "incident_id")]
    accidents = rows.where(is_accident()).select(
        VIN,
        period.alias("period"),
        F.col("incident_date"),
        F.lit(0).alias("kind"),
        F.col("incident_id"),
        *others,
    )
    repairs = rows.where(is_repair()).select(
        VIN,
        F.explode(F.array(period, period - 1)).alias("period"),
        F.col("incident_date"),
        F.lit(1).alias("kind"),
        F.col("incident_id"),
        *others,
    )
    # One exchange on (VIN, period) serves both the removal of identical
    # repeats (they share VIN and date, hence period) and the window.
    events = (
        accidents.unionByName(repairs)
        .repartition(VIN, "period")
        .dropDuplicates([VIN, "period", "incident_date", "kind", "incident_id", *others])
    )
    # Reverse order: later dates first; on one date repairs come before the
    # accident, so a running frame sees every repair on or after the accident.
    w = (
        Window.partitionBy(VIN, "period")
        .orderBy(F.desc("incident_date"), F.desc("kind"), F.desc("incident_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repair_struct = F.when(
        F.col("kind") == 1, F.struct(F.col("incident_date").alias("d"), F.col("incident_id").alias("i"))
    )
    nxt = events.select(
        VIN,
        "incident_date",
        "kind",
        "incident_id",
        F.last(repair_struct, ignorenulls=True).over(w).alias("next_repair"),
    ).where(F.col("kind") == 0)
    within = F.datediff(F.col("next_repair.d"), F.col("incident_date")) <= horizon_days
    matched = F.when(F.col("next_repair").isNotNull() & within, F.col("next_repair"))
    return nxt.select(
        F.col("incident_id").alias("accident_id"),
        VIN,
        F.col("incident_date").alias("accident_date"),
        matched["i"].alias("repair_id"),
        F.datediff(matched["d"], F.col("incident_date")).alias("days_to_repair"),
    )


def incidents_keyed(incidents: DataFrame) -> DataFrame:
    """Each record split into its VIN and a struct of the other seven fields."""
    return incidents.select(VIN, F.struct(*RECORD_FIELDS).alias("record"))


def donor_rows(incidents: DataFrame) -> DataFrame:
    """Records that can donate: both make and year present."""
    return incidents.where(donor_candidate())


def accident_rows(incidents: DataFrame) -> DataFrame:
    """Records of type exactly ``A``."""
    return incidents.where(is_accident())


def make_year_labels(incidents: DataFrame) -> DataFrame:
    """The ``make-year`` label of every usable vehicle."""
    vehicles = resolved_vehicles(incidents)
    return vehicles.select(VIN, make_year_label(F.col("make"), F.col("year")).alias("make_year"))


def accident_report_lines(report: DataFrame) -> DataFrame:
    """One ``make_year,accident_count`` text line per report row."""
    return report.select(
        F.concat_ws(",", "make_year", F.col("accident_count").cast("string")).alias("value")
    )


def make_year_drift(incidents: DataFrame) -> DataFrame:
    """Vehicles whose later complete records carry a make or year other than the donor's.

    One row per VIN (non-null) with at least one such record: the donor's
    make and year, the first disagreeing record (smallest incident_id, ties
    by make then year) and how many complete records disagree.  It sizes how
    often the first-donor rule hides a correction.
    """
    complete = incidents.where(F.col(VIN).isNotNull() & donor_candidate()).select(
        VIN, "incident_id", "make", "year"
    )
    donors = vehicle_donors(complete).select(
        VIN, F.col("make").alias("donor_make"), F.col("year").alias("donor_year")
    )
    differs = (F.col("make") != F.col("donor_make")) | (F.col("year") != F.col("donor_year"))
    # One row per VIN, make and year before the join.
    versions = complete.groupBy(VIN, "make", "year").agg(
        F.min("incident_id").alias("incident_id"), F.count(F.lit(1)).alias("n")
    )
    drift = versions.join(donors, VIN).where(differs)
    return (
        drift.groupBy(VIN, "donor_make", "donor_year")
        .agg(
            F.min(F.struct("incident_id", "make", "year")).alias("first"),
            F.sum("n").cast("bigint").alias("n_disagreeing"),
        )
        .select(
            VIN,
            "donor_make",
            "donor_year",
            F.col("first.incident_id").alias("first_incident_id"),
            F.col("first.make").alias("first_make"),
            F.col("first.year").alias("first_year"),
            "n_disagreeing",
        )
    )


def vehicle_ownership_spans(incidents: DataFrame) -> DataFrame:
    """Ownership spans between consecutive sale dates of each VIN, with their incidents.

    A span starts on each date with a sale (type exactly ``I``) of a non-null
    VIN and runs until the VIN's next sale date (``owned_to`` exclusive, null
    for the open last span).  Accidents and repairs (types exactly ``A`` and
    ``R``, repeats counted) dated inside a span are counted to it; records
    before a VIN's first sale belong to no span.

    Records are first reduced to one row per (VIN, date); the windows then
    order days and spans per VIN, so a placeholder VIN costs one row per day
    rather than one row per record.
    """
    dated = incidents.where(F.col(VIN).isNotNull() & F.col("incident_date").isNotNull())
    days = dated.groupBy(VIN, "incident_date").agg(
        F.min(F.when(is_sale(), F.col("incident_id"))).alias("sale_id"),
        F.count_if(is_sale()).cast("bigint").alias("n_sales"),
        F.count_if(is_accident()).cast("bigint").alias("n_accidents"),
        F.count_if(is_repair()).cast("bigint").alias("n_repairs"),
    )
    running = Window.partitionBy(VIN).orderBy("incident_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sale_day = F.when(F.col("sale_id").isNotNull(), F.col("incident_date"))
    owned = days.withColumn("owned_from", F.last(sale_day, ignorenulls=True).over(running)).where(
        F.col("owned_from").isNotNull()
    )
    spans = owned.groupBy(VIN, "owned_from").agg(
        F.max("sale_id").alias("sale_id"),
        F.sum("n_sales").cast("bigint").alias("n_sales"),
        F.sum("n_accidents").cast("bigint").alias("n_accidents"),
        F.sum("n_repairs").cast("bigint").alias("n_repairs"),
    )
    order = Window.partitionBy(VIN).orderBy("owned_from")
    return spans.select(
        VIN,
        F.row_number().over(order).alias("span_no"),
        "owned_from",
        F.lead("owned_from").over(order).alias("owned_to"),
        "sale_id",
        "n_sales",
        "n_accidents",
        "n_repairs",
    )


def accident_free_survival(incidents: DataFrame) -> DataFrame:
    """Per make, the share of vehicles still free of accidents by days since the first sale.

    A vehicle has a usable donor and a dated sale.  It is observed from its
    first sale until its first accident on or after that day, or else until its
    latest dated record.  One row per make and day with accidents: vehicles
    still observed on that day, accidents on it, and the share that has had none
    up to and including it (product-limit estimate).
    """
    date = F.col("incident_date")
    # A VIN's set of accident dates has one entry per calendar day at most, whatever the number of its records.
    vehicles = incidents.where(F.col(VIN).isNotNull()).groupBy(VIN).agg(
        donor_agg().alias("donor"),
        F.min(F.when(is_sale(), date)).alias("sold"),
        F.max(date).alias("last_seen"),
        F.collect_set(F.when(is_accident(), date)).alias("accidents"),
    )
    first_accident = F.array_min(F.filter("accidents", lambda d: d >= F.col("sold")))
    observed = vehicles.where(usable_donor(F.col("donor")) & F.col("sold").isNotNull()).select(
        F.col("donor.make").alias("make"), "sold", "last_seen", first_accident.alias("accident")
    )
    per_day = observed.groupBy("make", F.date_diff(F.coalesce("accident", "last_seen"), "sold").alias("day")).agg(
        F.count(F.lit(1)).alias("n_leaving"), F.count("accident").alias("n_accidents")
    )
    until_end = Window.partitionBy("make").orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.partitionBy("make").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = per_day.withColumn("n_at_risk", F.sum("n_leaving").over(until_end))
    free = F.product(1 - F.col("n_accidents") / F.col("n_at_risk")).over(so_far)
    return at_risk.select("make", "day", "n_at_risk", "n_accidents", free.alias("accident_free")).where("n_accidents > 0")
