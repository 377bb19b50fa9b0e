"""Runnable jobs: each takes a Spark session and a landing folder holding the raw
exports (``loyalty_history``, ``flight_activity``, ``calendar_days``,
``field_dictionary``, ``member_requests`` as Parquet) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyaltyspark.operators.graph import settle
from loyaltyspark.plans import activity as act
from loyaltyspark.plans import analysis as ana
from loyaltyspark.plans import approx as apx
from loyaltyspark.plans import audit as aud
from loyaltyspark.plans import deliveries as dlv
from loyaltyspark.plans import forecasts as fct
from loyaltyspark.plans import habits as hab
from loyaltyspark.plans import members as mem
from loyaltyspark.plans import membership as msp
from loyaltyspark.plans import reference_tables as ref
from loyaltyspark.plans import maintenance as mnt
from loyaltyspark.plans import models as mdl
from loyaltyspark.plans import orphans as orp
from loyaltyspark.plans import publish as pub
from loyaltyspark.plans import reports as rep
from loyaltyspark.plans import scores as sco
from loyaltyspark.plans import sharing as shr
from loyaltyspark.plans import validation as val
from loyaltyspark.plans.clean import CleanTables
from loyaltyspark.sources.catalog import new_run_folder, work_root
from loyaltyspark.sources.csv import load_clean_csv, write_clean_csv
from loyaltyspark.sources.tables import LandingTables


# Cleaning ---------------------------------------------------------------------------


def _written(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a run's folder and read it back."""
    df.write.mode("errorifexists").parquet(f"{folder}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def clean_members(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One typed, repaired row per member. Writes them, and the defect counters
    of the export, to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "clean-members", output_dir)
    t = CleanTables(spark, source_dir)
    _written(aud.in_order(aud.member_counters(t.member_lines)), folder, "audit")
    return _written(t.members, folder, "members")


def clean_activity(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per member and month, for clean members only. Writes them, and the
    defect counters of the feed, to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "clean-activity", output_dir)
    t = CleanTables(spark, source_dir, share_feed=True)
    _written(aud.in_order(aud.activity_counters(t.feed_groups, t.member_split)), folder, "audit")
    return _written(t.activity, folder, "activity")


def clean_calendar(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per valid calendar date with its period starts as parsed. Writes
    them, and the counters of invalid dates, to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "clean-calendar", output_dir)
    t = CleanTables(spark, source_dir)
    _written(aud.in_order(aud.calendar_counters(t.calendar_lines)), folder, "audit")
    return _written(t.calendar, folder, "calendar")


def clean_dictionary(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Distinct (table_name, field, description) rows of the data dictionary, also
    written to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "clean-dictionary", output_dir)
    return _written(CleanTables(spark, source_dir).dictionary, folder, "dictionary")


def clean_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The members export with every text field trimmed and missing tokens nulled."""
    return mem.cleaned_text(LandingTables(spark, source_dir).members())


def parse_member_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member key and numeric fields parsed from text; unparsable values are NULL."""
    return mem.parsed_fields(mem.cleaned_text(LandingTables(spark, source_dir).members()))


def member_month_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment and cancellation month starts per member line."""
    return mem.month_dates(LandingTables(spark, source_dir).members())


def salary_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact salary medians per education level, per tier after the first fill, and overall."""
    return CleanTables(spark, source_dir).salary_medians


def impute_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member line's salary after median filling, and which level filled it."""
    filled = CleanTables(spark, source_dir).imputed_lines
    return filled.select(
        "line_no", F.bround("salary", 2).try_cast(mem.MONEY_TYPE).alias("salary"), "salary_source"
    )


def keep_first_valid_member(spark: SparkSession, source_dir: str) -> DataFrame:
    """The line kept for each member key: the first one with every required field."""
    lines = CleanTables(spark, source_dir).member_lines
    return mem.valid_first_lines(lines).select("loyalty_number", "line_no")


def forward_fill_table_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each dictionary line's table name, carried down from the label above it."""
    return ref.table_names(LandingTables(spark, source_dir).dictionary()).select("line_no", "table_name")


def merge_member_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows summed per member and month, with the number of rows merged."""
    return act.merge_member_months(act.typed_feed(LandingTables(spark, source_dir).activity()))


def count_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member keys exported on more than one line, with copies and first line."""
    keys = mem.parsed_fields(mem.cleaned_text(LandingTables(spark, source_dir).members()))
    counts = keys.groupBy("loyalty_number").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no")
    )
    return counts.where(F.col("copies") > 1)


def find_orphan_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows whose member key is not a clean member."""
    t = CleanTables(spark, source_dir)
    return act.orphan_rows(t.raw.activity(), t.member_keys)


def orphan_activity_causes(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """What each gap in the members export costs in activity. Writes the feed rows
    without a member, each with its cause, to a new folder under ``output_dir``."""
    t = CleanTables(spark, source_dir)
    orphans = orp.orphans_with_cause(t.feed, t.member_lines, t.member_keys)
    return orp.orphan_activity_causes(_written(orphans, new_run_folder(spark, "orphans", output_dir), "orphans"))


def cleaning_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The twenty defect counters, also written as one headed CSV file in a new
    folder under ``output_dir``."""
    path = f"{new_run_folder(spark, 'audit', output_dir)}/cleaning_audit"
    t = CleanTables(spark, source_dir, share_feed=True)
    audit = aud.cleaning_audit(
        aud.member_counters(t.member_lines),
        aud.activity_counters(t.feed_groups, t.member_split),
        aud.calendar_counters(t.calendar_lines),
    )
    write_clean_csv(audit, path, single_file=True)
    return load_clean_csv(spark, path, "table_name string, `check` string, count bigint")


# Reports ----------------------------------------------------------------------------


def tier_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, mean lifetime value and salary spread per loyalty tier."""
    return rep.tier_value(CleanTables(spark, source_dir).members)


def member_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member count and mean lifetime value per province and gender."""
    return rep.member_distribution(CleanTables(spark, source_dir).members)


def tier_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, distance and mean distance per member-month, per loyalty tier."""
    t = CleanTables(spark, source_dir)
    return rep.tier_activity(t.members, t.activity)


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights and distance per activity year and month."""
    return rep.monthly_trend(CleanTables(spark, source_dir).activity)


def redemption_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points earned, redeemed, redemption cost and rate per education level."""
    t = CleanTables(spark, source_dir)
    return rep.redemption_by_education(t.members, t.activity)


def redemption_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points earned, redeemed, redemption cost and rate per loyalty tier."""
    t = CleanTables(spark, source_dir)
    return rep.redemption_by_tier(t.members, t.activity)


def cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolled, cancelled and churn rate per enrolment year."""
    return rep.cohort_churn(CleanTables(spark, source_dir).members)


def status_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member count and mean monthly flights and points, active against churned."""
    t = CleanTables(spark, source_dir)
    return rep.status_behavior(t.members, t.activity)


def top_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten members with the most distance flown."""
    t = CleanTables(spark, source_dir)
    return rep.top_members(t.members, t.activity)


def tier_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, distance and flying members per tier and month."""
    t = CleanTables(spark, source_dir)
    return rep.tier_monthly_trend(t.members, t.activity)


# Analyses ---------------------------------------------------------------------------


def member_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime totals and first and last flying month per member."""
    t = CleanTables(spark, source_dir)
    return ana.member_lifetime_summary(t.members, t.activity)


def members_without_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean members with no activity row."""
    t = CleanTables(spark, source_dir)
    return ana.members_without_activity(t.members, t.activity)


def activity_after_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights recorded after a member's cancellation month."""
    t = CleanTables(spark, source_dir)
    return ana.activity_after_cancellation(t.members, t.activity)


def cohort_activity_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each enrolment-year cohort flying in each month."""
    t = CleanTables(spark, source_dir)
    return ana.cohort_activity_retention(t.members, t.activity)


def monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members reported and members flying per activity month."""
    return ana.monthly_active_members(CleanTables(spark, source_dir).activity)


def enrollment_by_month_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """New enrolments and later cancellations per month and enrolment type."""
    return ana.enrollment_by_month_type(CleanTables(spark, source_dir).members)


def churn_by_enrollment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate and mean lifetime value per enrolment type and tier."""
    return ana.churn_by_enrollment_type(CleanTables(spark, source_dir).members)


def churn_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate per province, spellings folded."""
    return ana.churn_by_province(CleanTables(spark, source_dir).members)


def province_label_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """How province spellings fold into groups ignoring case and accents."""
    return ana.province_label_variants(CleanTables(spark, source_dir).members)


def points_running_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's running points balance, month by month."""
    return ana.points_running_balance(CleanTables(spark, source_dir).activity)


def monthly_trend_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month and year-over-year change in flights and distance."""
    return ana.monthly_trend_change(CleanTables(spark, source_dir).activity)


def member_month_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members with months missing between their first and last reported month."""
    return ana.member_month_gaps(CleanTables(spark, source_dir).activity)


def duplicate_member_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """For keys exported more than once, the fields whose copies disagree."""
    t = CleanTables(spark, source_dir)
    text = mem.cleaned_text(t.raw.members())
    keys = mem.parsed_fields(text).select("line_no", "loyalty_number")
    first = mem.valid_first_lines(t.member_lines).select("loyalty_number", "line_no")
    return ana.duplicate_member_conflicts(text, keys, first)


def quarterly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per calendar quarter, quarter starts taken from the clean calendar."""
    t = CleanTables(spark, source_dir)
    return ana.quarterly_activity(t.activity, t.calendar)


def late_arrivals_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late feed rows land after the end of their activity month."""
    return ana.late_arrivals_by_month(CleanTables(spark, source_dir).feed)


def redelivered_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed files holding rows that occur more than once."""
    return ana.redelivered_feed_rows(LandingTables(spark, source_dir).activity())


def points_liability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outstanding points per tier and month, valued in Canadian dollars."""
    t = CleanTables(spark, source_dir)
    return ana.points_liability(t.members, t.activity)


def member_tenure_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members, mean lifetime value and churn by whole years of tenure and tier."""
    t = CleanTables(spark, source_dir)
    return ana.member_tenure_value(t.members, t.activity)


def membership_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening members, sign-ups, cancellations and closing members per month and enrolment type."""
    return msp.membership_balance(CleanTables(spark, source_dir).members)


def membership_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of members still enrolled, by months of membership and tier."""
    return msp.membership_survival(CleanTables(spark, source_dir).members)


def campaign_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which groups of members the promotion attracted more than standard enrolment did."""
    return msp.campaign_adoption(CleanTables(spark, source_dir).members)


def campaign_recruit_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How members of each enrolment type fly, by months since enrolment."""
    t = CleanTables(spark, source_dir)
    return msp.campaign_recruit_activity(t.members, t.activity)


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members scored from 1 to 5 by recency, frequency and value."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return sco.rfm_scores(t.members, t.activity)


def campaign_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights of the promotion's recruits beside those of comparable standard recruits."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return msp.campaign_effect(t.members, t.activity)


def return_after_silence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely members are to fly again after months without a flight."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return hab.return_after_silence(t.members, t.activity)


def points_redemption_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the points earned in each month are redeemed, the oldest first."""
    return hab.points_redemption_lag(CleanTables(spark, source_dir, share_activity=True).activity)


def flight_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flights per tier and province: the latest half year as a test, and the next one."""
    t = CleanTables(spark, source_dir)
    return fct.flight_forecast(t.members, t.activity)


def share_members_anonymously(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Profiles that at least ten members share. Writes one row per released member
    and the number of those withheld to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "shared-profiles", output_dir)
    profiled = shr.profiled_members(CleanTables(spark, source_dir).members)
    levels = shr.hide_fields(profiled)
    _written(shr.released_members(profiled, levels), folder, "members")
    _written(shr.withheld_members(levels), folder, "withheld")
    return shr.released_profiles(levels)


def dashboard_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity by month, tier and province with all subtotals."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return msp.dashboard_cube(t.members, t.activity)


def churn_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member at each month, and whether they cancelled within three months."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return msp.churn_snapshots(t.members, t.activity)


def seasonal_distance_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance per calendar month relative to each member's yearly average."""
    return msp.seasonal_distance_index(CleanTables(spark, source_dir).activity)


def activity_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which activity months each feed file carries, with rows and lateness."""
    return dlv.activity_month_coverage(CleanTables(spark, source_dir).feed)


def trend_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each month's totals as they were known after every delivery."""
    t = CleanTables(spark, source_dir)
    return dlv.trend_restatements(t.feed, t.member_keys)


def repair_double_loads(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Member-months that double loading touched. Writes the activity table with
    each delivered line counted once to a new folder under ``output_dir``."""
    folder = new_run_folder(spark, "repaired-activity", output_dir)
    t = CleanTables(spark, source_dir)
    loads = _written(dlv.member_month_loads(t.feed, t.member_keys), folder, "loads")
    _written(dlv.repaired_activity(loads), folder, "activity")
    return dlv.double_loaded_months(loads)


# Validation -------------------------------------------------------------------------


def _clean_four(t: CleanTables) -> dict[str, DataFrame]:
    return {"members": t.members, "activity": t.activity, "calendar": t.calendar, "dictionary": t.dictionary}


def check_not_null(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """NULL counts of every column the published schema requires. The rows that
    lack a value go to ``violations`` in a new folder under ``output_dir``."""
    tables = _clean_four(CleanTables(spark, source_dir, share_activity=True))
    _written(val.not_null_violations(tables), new_run_folder(spark, "not-null", output_dir), "violations")
    return val.check_not_null(tables)


def check_unique_keys(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Repeated primary key values of each clean table. Their rows go to
    ``violations`` in a new folder under ``output_dir``."""
    tables = _clean_four(CleanTables(spark, source_dir, share_activity=True))
    _written(val.key_violations(tables), new_run_folder(spark, "unique-keys", output_dir), "violations")
    return val.check_unique_keys(tables)


def check_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the eight declared value rules."""
    t = CleanTables(spark, source_dir)
    return val.check_rules(t.members, t.activity)


def check_documented_values(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Members per value of the coded fields. Those with undocumented values go to
    ``violations`` in a new folder under ``output_dir``."""
    members = CleanTables(spark, source_dir).members
    undocumented = msp.coded_values(members).where("NOT documented").drop("documented")
    _written(undocumented, new_run_folder(spark, "documented-values", output_dir), "violations")
    return msp.check_documented_values(members)


def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity keys without a clean member."""
    t = CleanTables(spark, source_dir)
    return val.check_foreign_key(t.activity, t.members)


def check_text_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text lengths and numeric ranges against the published column types."""
    return val.check_text_lengths(_clean_four(CleanTables(spark, source_dir, share_activity=True)))


def validate_published_tables(
    spark: SparkSession, source_dir: str, mode: str = "report", output_dir: str | None = None
) -> DataFrame:
    """Every declared constraint with its violation count; mode 'fail' raises. The
    rows behind the counts go to ``violations`` in a new folder under ``output_dir``."""
    tables = _clean_four(CleanTables(spark, source_dir, share_activity=True))
    return val.validate_published_tables(tables, f"{new_run_folder(spark, 'validation', output_dir)}/violations", mode)


def quarantine_invalid_rows(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Split constraint-breaking rows into a quarantine; writes the valid tables
    and the quarantine (with reasons) under ``output_dir``."""
    output_dir = new_run_folder(spark, "quarantine", output_dir)
    t = CleanTables(spark, source_dir, share_activity=True)
    members, activity, quarantine = val.quarantine_split(t.members, t.activity)
    members.write.mode("errorifexists").parquet(f"{output_dir}/members")
    activity.write.mode("errorifexists").parquet(f"{output_dir}/activity")
    quarantine.write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/quarantine")


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw and clean row counts per table, with every removed row accounted for."""
    t = CleanTables(spark, source_dir, share_feed=True)
    return aud.row_count_reconciliation(
        t.member_lines, t.member_keys, t.feed_groups, t.member_split, t.calendar_lines, t.calendar,
        t.raw.dictionary(), t.dictionary,
    )


# Key maintenance --------------------------------------------------------------------


def delete_restricted(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply delete requests; writes the members table without deleted members
    under ``output_dir`` (activity is unchanged) and returns each request's status."""
    output_dir = new_run_folder(spark, "deletes", output_dir)
    t = CleanTables(spark, source_dir, share_activity=True)
    statuses = mnt.delete_statuses(t.raw.requests(), t.member_keys, t.activity)
    statuses.write.mode("errorifexists").parquet(f"{output_dir}/statuses")
    statuses = spark.read.parquet(f"{output_dir}/statuses")
    mnt.apply_deletes(t.members, statuses).write.mode("errorifexists").parquet(f"{output_dir}/members")
    return statuses


def _remap(spark: SparkSession, source_dir: str, output_dir: str | None) -> tuple[DataFrame, DataFrame]:
    output_dir = new_run_folder(spark, "remaps", output_dir)
    t = CleanTables(spark, source_dir, share_activity=True)
    statuses = mnt.remap_statuses(t.raw.requests(), t.member_keys, t.activity)
    statuses.write.mode("errorifexists").parquet(f"{output_dir}/statuses")
    statuses = spark.read.parquet(f"{output_dir}/statuses")
    chains = mnt.resolve_remap_chains(statuses)
    chains.write.mode("errorifexists").parquet(f"{output_dir}/chains")
    chains = spark.read.parquet(f"{output_dir}/chains")
    members, activity = mnt.apply_remaps(t.members, t.activity, chains)
    members.write.mode("errorifexists").parquet(f"{output_dir}/members")
    activity.write.mode("errorifexists").parquet(f"{output_dir}/activity")
    return statuses, chains


def remap_keys(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply remap requests in order; writes remapped members and activity (every
    activity row follows its member) under ``output_dir``; returns the statuses."""
    return _remap(spark, source_dir, output_dir)[0].select("request_id", "old_key", "new_key", "status", "activity_rows_moved")


def resolve_remap_chains(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Each original key of an applied remap chain with its final key and hop count."""
    return _remap(spark, source_dir, output_dir)[1]


def apply_member_requests(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply the whole log of remap and delete requests in order, each seeing all
    earlier effects. Writes the resulting members and activity to a new folder
    under ``output_dir`` and returns each request's outcome."""
    folder = new_run_folder(spark, "requests", output_dir)
    t = CleanTables(spark, source_dir, share_activity=True)
    outcomes = _written(mnt.request_outcomes(t.raw.requests(), t.member_keys, t.activity), folder, "outcomes")
    members, activity = mnt.publish_outcomes(t.members, t.activity, outcomes)
    _written(members, folder, "members")
    _written(activity, folder, "activity")
    return outcomes.select("request_id", "action", "original_key", "status")


# Approximate analyses ---------------------------------------------------------------


def approx_monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct flying members per month (HyperLogLog++)."""
    return apx.approx_monthly_active_members(CleanTables(spark, source_dir).activity)


def approx_salary_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based salary median per education level."""
    return apx.approx_salary_medians(CleanTables(spark, source_dir, share_feed=True).member_lines)


def approx_distance_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distance quantiles per member-month, per tier."""
    t = CleanTables(spark, source_dir)
    return apx.approx_distance_quantiles(t.members, t.activity)


def approx_top_distance_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members holding at least 0.1% of all distance."""
    return apx.approx_top_distance_members(CleanTables(spark, source_dir, share_activity=True).activity)


# Models -----------------------------------------------------------------------------


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored features: a model reads them many times while it is fitted."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return settle(mdl.member_features(t.members, t.activity))


def churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member's probability of cancelling in the last months of activity, from
    what was known before them; trained on a hashed 80% of the members at risk."""
    t = CleanTables(spark, source_dir, share_activity=True)
    return mdl.churn_model(settle(mdl.churn_features(t.members, t.activity)))[0]


def clv_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every member's lifetime value predicted by a regression on profile and activity."""
    return mdl.clv_model(_features(spark, source_dir))[0]


def member_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural k-means segment of every member."""
    return mdl.member_segments(_features(spark, source_dir))


# Jobs that write --------------------------------------------------------------------


def export_clean_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the four clean tables as loader-ready CSV and return the members
    export read back as text."""
    output_dir = new_run_folder(spark, "export", output_dir)
    paths = pub.export_clean_csv(CleanTables(spark, source_dir, share_activity=True), output_dir)
    return pub.exported_members_text(spark, paths["members"])


def load_clean_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, database: str = "loyalty"
) -> DataFrame:
    """Export, then load the exports into typed catalog tables and validate them."""
    output_dir = new_run_folder(spark, "load", output_dir)
    paths = pub.export_clean_csv(CleanTables(spark, source_dir, share_activity=True), f"{output_dir}/export")
    loaded, summary = pub.load_clean_tables(spark, paths, database, f"{output_dir}/warehouse")
    summary.write.mode("errorifexists").parquet(f"{output_dir}/validation")
    return loaded


def run_cleaning(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean all four exports, check integrity, write them and the audit as CSV;
    returns the rows written per table. A rerun replaces the current outputs."""
    return pub.run_cleaning(CleanTables(spark, source_dir, share_feed=True), output_dir or work_root(spark))


def exploratory_report_suite(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean once, write the eight exploratory reports as tables; returns rows per report."""
    output_dir = new_run_folder(spark, "reports", output_dir)
    return pub.exploratory_report_suite(CleanTables(spark, source_dir, share_feed=True), output_dir)


def publish_caseless_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, database: str = "loyalty_caseless"
) -> DataFrame:
    """Publish the clean tables so that plain SQL on them ignores case and accents;
    returns the distinct values of each text column, exactly and as published."""
    tables = _clean_four(CleanTables(spark, source_dir, share_activity=True))
    return pub.publish_caseless_tables(spark, tables, database, new_run_folder(spark, "caseless", output_dir))
