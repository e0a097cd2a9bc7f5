"""Jobs: each report wired to the stored tables of a warehouse folder.

Every function takes a SparkSession and the folder that holds the tables
(``<folder>/<table>.parquet``), reads what it needs with the declared schemas
and returns the report as a lazy DataFrame.  Jobs that write tables put them in
a fresh folder under the session's shared work folder (``spark.checkpoint.dir``)
and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalis.operators.constraints import enforce
from vitalis.plans import analytics, appending, cohorts, engagement, lapse, loading, maintenance, places, procedures, quality, recency, scoring
from vitalis.plans import coaches as coaches_plans
from vitalis.plans import customers as customers_plans
from vitalis.session import new_run_dir
from vitalis.sources.tables import read_table, table_files, table_path
from vitalis.sources.warehouse import Warehouse


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Health scores -----------------------------------------------------------------------------

def health_score(spark: SparkSession, root: str) -> DataFrame:
    return scoring.record_health_scores(_t(spark, root, "health_metrics"))


def user_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    return scoring.user_daily_trend(_t(spark, root, "health_metrics"))


def health_score_report(spark: SparkSession, root: str) -> DataFrame:
    return scoring.health_score_report(_t(spark, root, "health_metrics"))


def health_score_report_per_user(spark: SparkSession, root: str) -> DataFrame:
    return scoring.health_score_report_per_user(_t(spark, root, "health_metrics"))


def monthly_user_metrics(spark: SparkSession, root: str) -> DataFrame:
    return scoring.monthly_user_metrics(_t(spark, root, "health_metrics"))


# Customers, places and coaches ---------------------------------------------------------------

def premium_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.premium_customers(_t(spark, root, "customers"))


def age_band_or_engineers(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.age_band_or_engineers(_t(spark, root, "customers"))


def paid_adults_in_locations(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.paid_adults_in_locations(_t(spark, root, "customers"))


def incomplete_profiles(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.incomplete_profiles(_t(spark, root, "customers"))


def users_with_active_device(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.users_with_active_device(_t(spark, root, "customers"), _t(spark, root, "devices"))


def customer_locations(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_locations(_t(spark, root, "customers"), _t(spark, root, "geo_location"))


def customer_locations_left(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_locations(_t(spark, root, "customers"), _t(spark, root, "geo_location"), "left")


def customer_locations_full(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_locations_full(_t(spark, root, "customers"), _t(spark, root, "geo_location"))


def customer_locations_unmatched(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_locations_unmatched(_t(spark, root, "customers"),
                                                        _t(spark, root, "geo_location"))


def customer_page(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_page(_t(spark, root, "customers"))


def young_customers_vs_coaches(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.young_customers_vs_coaches(_t(spark, root, "customers"), _t(spark, root, "coaches"))


def customer_overview(spark: SparkSession, root: str) -> DataFrame:
    return customers_plans.customer_overview(
        _t(spark, root, "customers"), _t(spark, root, "devices"), _t(spark, root, "health_metrics"),
        _t(spark, root, "device_sessions"), _t(spark, root, "purchases"))


def coach_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return coaches_plans.coach_hierarchy(_t(spark, root, "coaches"))


def coach_chain_recursive(spark: SparkSession, root: str) -> DataFrame:
    return coaches_plans.coach_chain_recursive(_t(spark, root, "coaches"))


# Date windows ---------------------------------------------------------------------------------

def recent_registrations(spark: SparkSession, root: str) -> DataFrame:
    return recency.recent_registrations(_t(spark, root, "customers"))


def recent_metrics(spark: SparkSession, root: str) -> DataFrame:
    return recency.recent_metrics(_t(spark, root, "health_metrics"))


def lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    return recency.lapsed_customers(_t(spark, root, "customers"), _t(spark, root, "health_metrics"))


def recent_buyers_with_metrics(spark: SparkSession, root: str) -> DataFrame:
    return recency.recent_buyers_with_metrics(_t(spark, root, "customers"), _t(spark, root, "purchases"),
                                              _t(spark, root, "health_metrics"))


def registration_month_metrics(spark: SparkSession, root: str) -> DataFrame:
    return recency.registration_month_metrics(_t(spark, root, "customers"), _t(spark, root, "health_metrics"))


def registration_month_metrics_same_year(spark: SparkSession, root: str) -> DataFrame:
    return recency.registration_month_metrics(_t(spark, root, "customers"), _t(spark, root, "health_metrics"),
                                              match_year=True)


def stale_new_devices(spark: SparkSession, root: str) -> DataFrame:
    return recency.stale_new_devices(_t(spark, root, "devices"))


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return recency.monthly_activity(_t(spark, root, "customers"), _t(spark, root, "health_metrics"))


def randomize_dates(spark: SparkSession, root: str) -> DataFrame:
    return recency.randomize_dates(_t(spark, root, "health_metrics"), seed=7)


# Engagement pipeline and session reports -----------------------------------------------------------

def dedup_sessions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.dedup_sessions(_t(spark, root, "device_sessions"))


def active_sessions(spark: SparkSession, root: str) -> DataFrame:
    return engagement.active_sessions(_t(spark, root, "device_sessions"))


def clean_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the set-aside customers with their rules under ``out_dir`` and
    returns the clean customers."""
    customers = _t(spark, root, "customers")
    out = out_dir or new_run_dir(spark, "clean_customers")
    maintenance.write_table(engagement.customer_rule_violations(customers), f"{out}/customer_quarantine",
                            mode="overwrite")
    return engagement.clean_customers(customers)


def customer_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the customers that the clean stage sets aside, as stored, with each rule they break."""
    out = out_dir or new_run_dir(spark, "customer_quarantine")
    return maintenance.write_table(engagement.customer_quarantine(_t(spark, root, "customers")),
                                   f"{out}/customer_quarantine", mode="overwrite")


def clean_devices(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the set-aside devices with their rules under ``out_dir`` and
    returns the clean devices."""
    devices = _t(spark, root, "devices")
    out = out_dir or new_run_dir(spark, "clean_devices")
    maintenance.write_table(engagement.device_quarantine(devices), f"{out}/device_quarantine", mode="overwrite")
    return engagement.clean_devices(devices)


def enriched_sessions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Writes the rows set aside for too-wide text under ``out_dir`` and
    returns the enriched sessions."""
    args = (_t(spark, root, "device_sessions"), _t(spark, root, "customers"), _t(spark, root, "devices"))
    out = out_dir or new_run_dir(spark, "enriched_sessions")
    maintenance.write_table(engagement.enriched_session_quarantine(*args), f"{out}/enriched_quarantine",
                            mode="overwrite")
    return engagement.enriched_sessions(*args)


def _activity(spark: SparkSession, root: str):
    return engagement.user_device_activity(_t(spark, root, "device_sessions"), _t(spark, root, "customers"),
                                           _t(spark, root, "devices"), _t(spark, root, "geo_location"))


def user_device_activity(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs the engagement job and writes the activity table and its
    quarantine under ``out_dir`` (a fresh run folder by default); returns the
    written activity table."""
    kept, quarantined = engagement.user_device_activity(
        _t(spark, root, "device_sessions"), _t(spark, root, "customers"), _t(spark, root, "devices"),
        _t(spark, root, "geo_location"), materialize=True)
    kept, misfits = maintenance.insert_by_position(kept, engagement.ACTIVITY_SCHEMA)
    quarantined = quarantined.unionByName(misfits)
    out = out_dir or new_run_dir(spark, "user_device_activity")
    return maintenance.write_validated(kept, quarantined, f"{out}/user_device_activity",
                                       f"{out}/user_device_activity_quarantine")


def engagement_by_location(spark: SparkSession, root: str) -> DataFrame:
    return engagement.engagement_by_location(_activity(spark, root)[0])


def session_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_activity_profile(_activity(spark, root)[0], engagement.activity_tasks(_t(spark, root, "device_sessions")))


def device_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return engagement.device_daily_usage(_t(spark, root, "device_sessions"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return engagement.approx_daily_active_users(_t(spark, root, "device_sessions"))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return engagement.approx_session_duration_quantiles(_t(spark, root, "device_sessions"),
                                                        _t(spark, root, "devices"))


# Data quality -----------------------------------------------------------------------------------------

def customer_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.customer_key_violations(_t(spark, root, "customers"))


def customer_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return engagement.customer_rule_violations(_t(spark, root, "customers"))


def device_null_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.device_null_violations(_t(spark, root, "devices"))


def device_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.device_orphans(_t(spark, root, "devices"), _t(spark, root, "customers"))


def session_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.session_orphans(_t(spark, root, "device_sessions"), _t(spark, root, "devices"),
                                   _t(spark, root, "customers"))


def session_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.session_key_violations(_t(spark, root, "device_sessions"))


def metric_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.metric_rule_violations(_t(spark, root, "health_metrics"))


def metric_orphans(spark: SparkSession, root: str) -> DataFrame:
    return quality.metric_orphans(_t(spark, root, "health_metrics"), _t(spark, root, "customers"))


def clean_customer_length_violations(spark: SparkSession, root: str) -> DataFrame:
    return engagement.clean_customer_length_violations(_t(spark, root, "customers"))


def quality_report(spark: SparkSession, root: str, out_dir: str | None = None, fail_on_violation: bool = False
                   ) -> DataFrame:
    """Writes the combined quality report as a table and returns it; with
    ``fail_on_violation`` a non-empty report raises after it is written."""
    report = quality.quality_report(_t(spark, root, "customers"), _t(spark, root, "devices"),
                                    _t(spark, root, "health_metrics"), _t(spark, root, "device_sessions"))
    out = out_dir or new_run_dir(spark, "quality_report")
    written = maintenance.write_table(report, f"{out}/quality_report", mode="overwrite")
    if fail_on_violation:
        enforce(written, "quality report")
    return written


# Table maintenance --------------------------------------------------------------------------------------

def _namespace(spark: SparkSession, out: str) -> str:
    name = "vitalis_" + out.rstrip("/").rsplit("/", 1)[-1][:16]
    return maintenance.create_namespace(spark, name, f"{out}/catalog")


def archive_metrics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "archive_metrics")
    return maintenance.archive_metrics(_t(spark, root, "health_metrics"), _t(spark, root, "customers"),
                                       f"{out}/health_metrics_archive",
                                       quarantine_path=f"{out}/health_metrics_archive_quarantine")


def archive_rename_history(spark: SparkSession, root: str) -> DataFrame:
    """Archives the old records, registers the archive as a catalog table and
    renames it to health_metrics_history."""
    out = new_run_dir(spark, "archive_rename_history")
    archive_metrics(spark, root, out)
    ns = _namespace(spark, out)
    maintenance.register_table(spark, ns, "health_metrics_archive", f"{out}/health_metrics_archive",
                               maintenance.ARCHIVE_SCHEMA, "month_date")
    history = maintenance.rename_table(spark, ns, "health_metrics_archive", "health_metrics_history")
    return history.select(*maintenance.ARCHIVE_COLUMNS)


def customers_backup(spark: SparkSession, root: str) -> DataFrame:
    ns = _namespace(spark, new_run_dir(spark, "customers_backup"))
    return maintenance.copy_table(_t(spark, root, "customers"), ns, "customers_backup")


def snapshot_tables(spark: SparkSession, root: str, target_root: str | None = None, as_of="2025-12-20 02:00:00"
                    ) -> DataFrame:
    target = target_root or new_run_dir(spark, "snapshots")
    return maintenance.snapshot_tables(spark, root, target, as_of)


def database_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Loads customers, devices, sessions and health records into the warehouse folder ``out_dir``, parents first, and
    returns how many rows of each were repeats, set aside and loaded."""
    sources = [spark.read.parquet(table_path(root, name)) for name in ("customers", "devices", "device_sessions", "health_metrics")]
    return loading.load_tables(Warehouse(spark, out_dir or new_run_dir(spark, "database_load")), *sources)


def metrics_append(spark: SparkSession, root: str, out_dir: str | None = None, since: str = "2025-01-01") -> DataFrame:
    """Loads the tables with the health records dated before ``since``, then adds the later records and those without a
    date as a second delivery, which is checked through key filters; returns the counts of that delivery."""
    warehouse = Warehouse(spark, out_dir or new_run_dir(spark, "metrics_append"))
    customers, devices, sessions, metrics = (
        spark.read.parquet(table_path(root, name)) for name in ("customers", "devices", "device_sessions", "health_metrics"))
    early = F.coalesce(F.col("date") < F.lit(since).cast("date"), F.lit(False))
    loading.load_tables(warehouse, customers, devices, sessions, metrics.filter(early))
    return appending.append_rows(warehouse, "health_metrics", metrics.filter(~early))


def devices_drop_notification(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "devices_drop_notification")
    return maintenance.drop_column(_t(spark, root, "devices"), "notification_enabled", f"{out}/devices")


def column_catalog(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.column_catalog(spark, root)


def table_columns(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.table_columns(spark, root, "health_metrics")


def metrics_cluster_layout(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "metrics_cluster_layout")
    return maintenance.metrics_cluster_layout(_t(spark, root, "health_metrics"), f"{out}/health_metrics")


def device_last_sync_upsert(spark: SparkSession, root: str) -> DataFrame:
    out = new_run_dir(spark, "device_last_sync_upsert")
    merged = maintenance.device_last_sync_upsert(_t(spark, root, "devices"), _t(spark, root, "device_sync_log"))
    return maintenance.write_table(merged, f"{out}/devices")


def inventory_add_restock_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Builds the product inventory from purchases and adds a NOT NULL
    restock_threshold column with default 10."""
    out = new_run_dir(spark, "inventory")
    inventory = maintenance.write_table(maintenance.product_inventory(_t(spark, root, "purchases")),
                                        f"{out}/inventory_v1")
    return maintenance.add_column(inventory, "restock_threshold", "int", 10, f"{out}/inventory_v2")


# Numeric screens and window reports ------------------------------------------------------------------

def overtraining(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overtraining(_t(spark, root, "health_metrics"))


def overtraining_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.overtraining(_t(spark, root, "health_metrics"), approximate=True)


def user_window_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_window_profile(_t(spark, root, "health_metrics"))


def user_window_profile_intended(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_window_profile_intended(_t(spark, root, "health_metrics"))


def user_window_navigation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_window_navigation(_t(spark, root, "health_metrics"))


def user_window_navigation_intended(spark: SparkSession, root: str) -> DataFrame:
    return analytics.user_window_navigation_intended(_t(spark, root, "health_metrics"))


# Request-driven routines ---------------------------------------------------------------------------------

def summary_request_rejections(spark: SparkSession, root: str) -> DataFrame:
    return procedures.summary_request_rejections(_t(spark, root, "summary_requests"), _t(spark, root, "customers"))


def user_health_summary(spark: SparkSession, root: str) -> DataFrame:
    return procedures.user_health_summary(_t(spark, root, "summary_requests"), _t(spark, root, "customers"),
                                          _t(spark, root, "health_metrics"), _t(spark, root, "devices"))


def _workout(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return procedures.workout_device_update(_t(spark, root, "workout_update_requests"),
                                            _t(spark, root, "health_metrics"), _t(spark, root, "devices"))


def workout_device_update(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs the update routine on the warehouse folder ``out_dir``, which starts with the health_metrics and devices of
    ``root``, and appends the failures to the error log there; returns each request's outcome."""
    out = out_dir or new_run_dir(spark, "workout_device_update")
    warehouse = Warehouse(spark, out)
    if "health_metrics" not in warehouse.tables():
        warehouse.commit({name: table_files(spark, root, name) for name in ("health_metrics", "devices")})
    outcomes = procedures.update_workouts(warehouse, _t(spark, root, "workout_update_requests"))
    errors, log = procedures.error_log_rows(outcomes), f"{out}/error_log"
    if maintenance.path_exists(spark, log):  # a rerun logs no request twice
        errors = errors.join(spark.read.schema(errors.schema).parquet(log).select("request_id"), "request_id", "left_anti")
    maintenance.write_table(errors, log, mode="append")
    return outcomes


def error_log_reset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Runs the update routine, then empties its error log; returns the log's row counts before and after."""
    out = out_dir or new_run_dir(spark, "error_log_reset")
    workout_device_update(spark, root, out)
    return spark.createDataFrame([maintenance.empty_in_place(spark, f"{out}/error_log")], "rows_removed long, rows_left long")


def workout_updated_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _workout(spark, root)["metrics"].select("record_id", "user_id", "date", "workout_frequency")


def workout_updated_devices(spark: SparkSession, root: str) -> DataFrame:
    return _workout(spark, root)["devices"].select("device_id", "user_id", "device_status")


def workout_error_log(spark: SparkSession, root: str) -> DataFrame:
    return _workout(spark, root)["errors"]


# Lapse risk -------------------------------------------------------------------------------------------------

def lapse_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return lapse.lapse_risk_model(_t(spark, root, "customers"), _t(spark, root, "health_metrics"),
                                  _t(spark, root, "device_sessions"), _t(spark, root, "purchases"))


# Further reports ------------------------------------------------------------------------------------------

def device_sync_health(spark: SparkSession, root: str) -> DataFrame:
    """Per device over the whole sync log: distinct attempts, successes,
    failures and the latest attempt and success (the streaming job's batch form)."""
    from vitalis.streaming.sync import sync_status
    return sync_status(_t(spark, root, "device_sync_log"))


def activity_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows the engagement job sets aside, each with the rule it breaks."""
    return _activity(spark, root)[1]


def monthly_activity_current_only(spark: SparkSession, root: str) -> DataFrame:
    """The monthly activity report without the customers that have no record this month."""
    return monthly_activity(spark, root).filter("records_this_month > 0")


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.retention_cohorts(_t(spark, root, "customers"), _t(spark, root, "health_metrics"))


def purchase_effect(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.purchase_effect(_t(spark, root, "purchases"), _t(spark, root, "health_metrics"))


def daily_wear_time(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.daily_wear_time(_t(spark, root, "device_sessions"))


def shared_device_groups(spark: SparkSession, root: str) -> DataFrame:
    return cohorts.shared_device_groups(_t(spark, root, "device_sessions"))


def location_health(spark: SparkSession, root: str) -> DataFrame:
    return places.location_health(_t(spark, root, "customers"), _t(spark, root, "health_metrics"), _t(spark, root, "geo_location"))
