"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables, reads what it needs and returns the result DataFrame.

These are the entry points a scheduler calls; ``RunConfig`` carries the
``as_of`` a refresh runs as.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from campaignlens.config import INSTORE, RunConfig
from campaignlens.operators import graph
from campaignlens.operators.cohorts import campaign_new_members as _new_members
from campaignlens.operators.cohorts import campaign_registrants as _registrants
from campaignlens.operators.identity import identity_lookup as _identity_lookup
from campaignlens.plans import approximate, contacts, customers, history, journeys, quality, refresh, reports, traffic
from campaignlens.plans import registrations as reg
from campaignlens.plans import transactions as tx
from campaignlens.plans.common import calendar
from campaignlens.sources.sink import read_parts, read_report, write_report
from campaignlens.sources.tables import INPUT_TABLES, Inputs
from campaignlens.sources.workspace import job_location
from campaignlens.streaming import events as streams

DEFAULT = RunConfig()


def traffic_daily(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return traffic.traffic_daily(i.store_daily, i.campaigns, cfg)


def transaction_campaign(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return tx.transaction_campaign(i.order_lines, i.members, i.campaigns, i.campaigns_legacy, cfg)


def campaign_new_members(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return _new_members(i.members, calendar(i.campaigns, cfg).venue(INSTORE))


def offsite_order_sales(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return tx.offsite_order_sales(i.order_lines, i.members, i.campaigns, cfg)


def instore_order_sales(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return tx.instore_order_sales(i.order_lines, i.members, i.campaigns, i.campaigns_legacy, cfg)


def identity_lookup(spark: SparkSession, root: str, prop_key: str = "id_CRM_memberid") -> DataFrame:
    return _identity_lookup(Inputs(spark, root).identities, prop_key)


def contact_add_events(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return contacts.contact_add_events(i.app_events, i.identities, i.contact_tags, cfg)


def _adds_and_calendar(spark: SparkSession, root: str, cfg: RunConfig):
    i = Inputs(spark, root)
    return contacts.contact_add_events(i.app_events, i.identities, i.contact_tags, cfg), calendar(i.campaigns, cfg)


def contact_adds_all(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    adds, cal = _adds_and_calendar(spark, root, cfg)
    return contacts.contact_adds_all(adds, cal)


def contact_adds_offsite(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    adds, cal = _adds_and_calendar(spark, root, cfg)
    return contacts.contact_adds_offsite(adds, cal)


def contact_adds_instore(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    adds, cal = _adds_and_calendar(spark, root, cfg)
    return contacts.contact_adds_instore(contacts.contact_adds_all(adds, cal), contacts.contact_adds_offsite(adds, cal))


def contact_adds(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return contacts.contact_adds(i.app_events, i.identities, i.contact_tags, i.campaigns, cfg)


def registration_plan(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> reg.RegistrationPlan:
    i = Inputs(spark, root)
    return reg.RegistrationPlan(i.app_events, i.identities, i.contact_tags, i.members, i.order_lines, i.campaigns, cfg)


def registration_events(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).events


def campaign_registrants(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return _registrants(i.members, calendar(i.campaigns, cfg).venue(INSTORE))


def registrations_offsite(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).offsite


def registrations_instore(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).instore


def first_paid_date(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return reg.first_paid_date(i.order_lines, calendar(i.campaigns, cfg))


def campaign_orders(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).orders()


def effective_orders_only(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).orders(effective_only=True)


def registrant_conversion(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return registration_plan(spark, root, cfg).conversion()


def registrations(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return reg.registrations(i.app_events, i.identities, i.contact_tags, i.members, i.order_lines, i.campaigns, cfg)


def new_member_strict(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, same_store: bool = True, same_day: bool = False) -> DataFrame:
    i = Inputs(spark, root)
    return tx.campaign_sales(
        i.order_lines, i.members, i.campaigns, i.campaigns_legacy, cfg, same_store=same_store, same_day=same_day
    )


def new_member_offsite_only(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    offsite = registration_plan(spark, root, cfg).offsite
    return tx.offsite_sales_with_offsite_cohort(i.order_lines, i.campaigns, offsite, cfg)


def returns_by_campaign(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return tx.returns_by_campaign(i.order_lines, i.campaigns, i.campaigns_legacy, cfg)


def sales_by_distributor_month(spark: SparkSession, root: str) -> DataFrame:
    return tx.sales_by_distributor_month(Inputs(spark, root).order_lines)


def contact_add_channel_mix(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    adds, cal = _adds_and_calendar(spark, root, cfg)
    return contacts.contact_add_channel_mix(adds, cal)


def distinct_member_count(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.distinct_member_count(registrations(spark, root, cfg))


def conversion_funnel(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.conversion_funnel(registrations(spark, root, cfg))


def member_order_count(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.member_order_count(transaction_campaign(spark, root, cfg))


def campaign_sales_summary(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.campaign_sales_summary(transaction_campaign(spark, root, cfg))


def new_vs_existing_sales_daily(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.new_vs_existing_sales_daily(transaction_campaign(spark, root, cfg))


def top_sub_campaigns_by_sales(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.top_sub_campaigns_by_sales(transaction_campaign(spark, root, cfg))


def top_stores_by_new_members(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.top_stores_by_new_members(campaign_new_members(spark, root, cfg))


def campaign_traffic_summary(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.campaign_traffic_summary(traffic_daily(spark, root, cfg))


def unattributed_traffic(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.unattributed_traffic(traffic_daily(spark, root, cfg))


def traffic_rollup(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.traffic_rollup(traffic_daily(spark, root, cfg))


def traffic_sales_ratio(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.traffic_sales_ratio(traffic_daily(spark, root, cfg), transaction_campaign(spark, root, cfg))


def campaign_scorecard(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.campaign_scorecard(
        Inputs(spark, root).campaigns,
        traffic_daily(spark, root, cfg),
        transaction_campaign(spark, root, cfg),
        contact_adds(spark, root, cfg),
        registrations(spark, root, cfg),
    )


def shopper_rank(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.shopper_rank(campaign_orders(spark, root, cfg))


def repeat_shoppers(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.repeat_shoppers(campaign_orders(spark, root, cfg))


def member_first_purchase_lag(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return reports.member_first_purchase_lag(campaign_new_members(spark, root, cfg), first_paid_date(spark, root, cfg))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.source_profile({n: i.table(n) for n in INPUT_TABLES})


def latest_contact_tag(spark: SparkSession, root: str) -> DataFrame:
    return quality.latest_contact_tag(Inputs(spark, root).contact_tags)


def identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.identity_conflicts(Inputs(spark, root).identities)


def order_lines_dedup(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_lines_dedup(Inputs(spark, root).order_lines)


def members_current(spark: SparkSession, root: str) -> DataFrame:
    return quality.members_current(Inputs(spark, root).members)


def calendar_quality_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.calendar_quality_check(Inputs(spark, root).campaigns)


def campaign_calendar_diff(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return quality.campaign_calendar_diff(i.campaigns, i.campaigns_legacy)


def store_code_match_audit(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    adds = contacts.decoded_contact_adds_all_time(i.app_events)
    sources = {
        "order_lines.lego_store_code": i.order_lines.select("lego_store_code"),
        "order_lines.original_store_code": i.order_lines.select("original_store_code"),
        "store_daily.lego_store_code": i.store_daily.select("lego_store_code"),
        "members.eff_reg_store": i.members.select("eff_reg_store"),
        "app_events.store_codes": adds.select("store_codes"),
    }
    return quality.store_code_match_audit(sources, i.campaigns, calendar(i.campaigns, cfg).broadcastable)


def channel_tag_mismatch(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    adds, cal = _adds_and_calendar(spark, root, cfg)
    return quality.channel_tag_mismatch(adds, cal)


def event_payload_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.event_payload_keys(Inputs(spark, root).app_events)


def event_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    location = job_location(spark, "checked_events", root)
    quality.write_checked_events(Inputs(spark, root).app_events, location)
    return quality.payload_quarantine(spark, location)


def order_line_checks(spark: SparkSession, root: str) -> DataFrame:
    location = job_location(spark, "rejected_order_lines", root)
    write_report(quality.order_line_failures(Inputs(spark, root).order_lines), location)
    return quality.order_line_checks(read_report(spark, location))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_event_report(Inputs(spark, root).app_events)


def campaign_overlap(spark: SparkSession, root: str) -> DataFrame:
    return quality.campaign_overlap(Inputs(spark, root).campaigns)


def approx_campaign_reach(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return approximate.approx_campaign_reach(contact_adds(spark, root, cfg))


def approx_daily_active_trackers(spark: SparkSession, root: str) -> DataFrame:
    return approximate.approx_daily_active_trackers(Inputs(spark, root).app_events)


def approx_order_value_quantiles(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return approximate.approx_order_value_quantiles(campaign_orders(spark, root, cfg))


def member_campaign_history(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return history.member_campaign_history(campaign_new_members(spark, root, cfg), registrations(spark, root, cfg))


def cross_campaign_repeat_buyers(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return history.cross_campaign_repeat_buyers(campaign_new_members(spark, root, cfg), Inputs(spark, root).order_lines)


def campaign_sales_lift(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return history.campaign_sales_lift(i.order_lines, i.campaigns, i.campaigns_legacy, cfg)


def offsite_rows_without_sales(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return history.offsite_rows_without_sales(
        i.order_lines, i.campaigns, registrations_offsite(spark, root, cfg), contact_adds_offsite(spark, root, cfg), cfg
    )


def order_last_contact_add(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return history.order_last_contact_add(i.order_lines, contacts.contact_adds_with_member(i.app_events, i.identities, cfg))


def member_cohort_retention(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return history.member_cohort_retention(members_current(spark, root), campaign_new_members(spark, root, cfg), Inputs(spark, root).order_lines)


def campaign_traffic_uplift(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return traffic.campaign_traffic_uplift(i.store_daily, calendar(i.campaigns, cfg))


def sales_reconciliation(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return tx.sales_reconciliation(i.order_lines, transaction_campaign(spark, root, cfg), i.campaigns, i.campaigns_legacy, cfg)


def app_sessions(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return customers.app_sessions(Inputs(spark, root).app_events, cfg)


def products_bought_together(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return customers.products_bought_together(i.order_lines, calendar(i.campaigns, cfg))


def campaign_audience(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    i = Inputs(spark, root)
    return customers.campaign_audience(i.members, i.order_lines, i.identities, i.contact_tags, cfg)


# jobs that write tables or keep progress ----------------------------------------

MERGE_FIRST_DAY = date(2023, 1, 1)
MERGE_DAYS_PER_RUN = 92


REGISTRATIONS_TABLE = "campaign_registrations"


def _refreshed(name: str, spark: SparkSession, root: str, cfg: RunConfig) -> DataFrame:
    """Replace one report's table, the same for every as_of, and read it back."""
    location = f"{job_location(spark, 'reports', root)}/{name}"
    refresh.refresh_report(name, Inputs(spark, root), location, cfg)
    return read_report(spark, location)


def refresh_traffic_daily(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _refreshed("traffic_daily", spark, root, cfg)


def refresh_transaction_campaign(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _refreshed("transaction_campaign", spark, root, cfg)


def refresh_contact_adds(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _refreshed("contact_adds", spark, root, cfg)


def refresh_registrations(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return _refreshed("registrations", spark, root, cfg)


def refresh_all_reports(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    location = job_location(spark, "reports", root)
    return refresh.refresh_reports(Inputs(spark, root), location, cfg)


def report_refresh_changes(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT, previous: RunConfig = RunConfig(datetime(2024, 11, 20, 8, 30))) -> DataFrame:
    return refresh.refresh_changes(Inputs(spark, root), job_location(spark, "reports", root), previous, cfg)


def publish_checked_reports(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return refresh.publish_checked_reports(Inputs(spark, root), job_location(spark, "checked_reports", root), cfg)


def distributor_extracts(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return refresh.distributor_extracts(Inputs(spark, root), job_location(spark, "distributor_extracts", root), cfg)


def registrations_create_table(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    location = job_location(spark, "registrations_table", root)
    return refresh.recreate_table(registrations(spark, root, cfg), REGISTRATIONS_TABLE, location)


def _merged(name: str, merge, spark: SparkSession, root: str, last: date, days_per_run: int) -> DataFrame:
    """Bring a report's table up to date run by run, then read it."""
    i, location = Inputs(spark, root), job_location(spark, name, root, "parts")
    refresh.run_in_chunks(lambda a, b: merge(i, location, a, b), MERGE_FIRST_DAY, last, days_per_run)
    return read_parts(spark, location)


def traffic_daily_merge(spark: SparkSession, root: str, last: date = date(2024, 12, 31), days_per_run: int = MERGE_DAYS_PER_RUN) -> DataFrame:
    return _merged("traffic_daily_merge", refresh.traffic_merge, spark, root, last, days_per_run)


def transactions_daily_merge(spark: SparkSession, root: str, last: date = date(2024, 12, 31), days_per_run: int = MERGE_DAYS_PER_RUN) -> DataFrame:
    return _merged("transactions_daily_merge", refresh.transactions_merge, spark, root, last, days_per_run)


def contact_adds_daily_merge(spark: SparkSession, root: str, last: date = date(2024, 12, 19), days_per_run: int = MERGE_DAYS_PER_RUN) -> DataFrame:
    return _merged("contact_adds_daily_merge", refresh.contact_adds_merge, spark, root, last, days_per_run)


def registrations_daily_merge(spark: SparkSession, root: str, last: date = date(2024, 12, 19), days_per_run: int = MERGE_DAYS_PER_RUN) -> DataFrame:
    return _merged("registrations_daily_merge", refresh.registrations_merge, spark, root, last, days_per_run)


def contact_adds_stream(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return streams.contact_adds_stream(spark, root, job_location(spark, "contact_adds_stream", root), cfg)


def registration_events_stream(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return streams.registration_events_stream(spark, root, job_location(spark, "registration_events_stream", root), cfg)


def event_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.event_counts_stream(spark, root, job_location(spark, "event_counts_stream", root))


def app_events_dedup_stream(spark: SparkSession, root: str) -> DataFrame:
    return streams.app_events_dedup_stream(spark, root, job_location(spark, "app_events_dedup_stream", root))


def identity_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.connected_groups(Inputs(spark, root).identities)


def person_campaign_journey(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    return journeys.person_campaign_journey(
        identity_graph_components(spark, root),
        contact_adds(spark, root, cfg),
        registrations(spark, root, cfg),
        registration_plan(spark, root, cfg).orders(paid_at=True),
    )


PROPENSITY_HOLDOUT_DAYS = 172


def conversion_propensity(spark: SparkSession, root: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """Scores of all registrants; sub-campaigns that end in the last
    ``PROPENSITY_HOLDOUT_DAYS`` days before ``as_of``, or later, are held out."""
    features = journeys.propensity_features(registrations(spark, root, cfg), contact_adds(spark, root, cfg), Inputs(spark, root).order_lines)
    return journeys.conversion_propensity(features, cfg.today - timedelta(days=PROPENSITY_HOLDOUT_DAYS))
