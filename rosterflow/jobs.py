"""Registry of all jobs that read from a source folder, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterflow.models import (
    churn,
    opens,
    recommendations,
    scanners,
    segments,
    takeovers,
)
from rosterflow.models import logins as login_models
from rosterflow.plans import dashboard
from rosterflow.plans.email import (
    attribution,
    audiences,
    campaigns,
    conversions,
    engagement,
    events,
    loading,
    reading,
    recipients,
    runs,
)
from rosterflow.plans.email import steps as email_steps
from rosterflow.plans.logins import activity, report, security
from rosterflow.plans.members import identity, lifecycle, profiles
from rosterflow.plans.points import balances, completion, ledger, modules
from rosterflow.plans.points import steps as points_steps
from rosterflow.plans.quality import audits, snapshot
from rosterflow.plans.subscriptions import (
    products,
    recurring,
    retention,
    summary,
    terms,
)
from rosterflow.plans.subscriptions import steps as subscription_steps
from rosterflow.streaming.base import LiveTable
from rosterflow.streaming.email import (
    DailyEmailActivity,
    EventIngest,
    LiveCampaignEngagement,
    ReadingSessions,
)
from rosterflow.streaming.logins import FailedLoginAlerts, LiveLoginReport
from rosterflow.streaming.points import CompletionMilestones, LivePointsBalances

_BATCH_JOBS = (
    dashboard.dashboard_refresh,
    report.login_report,
    report.resume_batched_export,
    activity.daily_logins,
    activity.rolling_active_members,
    activity.login_streaks,
    security.failed_login_bursts,
    security.success_after_failures,
    security.failed_name_matches,
    security.shared_address_groups,
    security.approx_heavy_failure_sources,
    summary.subscriber_summary,
    summary.merge_subscriber_summary,
    terms.subscription_terms,
    terms.current_subscription,
    terms.membership_spells,
    terms.plan_transitions,
    terms.resubscription_chains,
    retention.monthly_subscription_flow,
    retention.cohort_retention,
    retention.subscription_survival,
    products.live_product_mix,
    products.product_revenue_monthly,
    products.subscription_revenue,
    recurring.recurring_revenue_movements,
    subscription_steps.subscription_owners,
    subscription_steps.subscription_periods,
    subscription_steps.first_subscriptions,
    subscription_steps.weighted_subscriptions,
    subscription_steps.paying_customers,
    subscription_steps.cancel_counts,
    ledger.points_ledger,
    ledger.roll_points_ledger,
    completion.completion_report,
    completion.unlock_progress,
    balances.points_running_balance,
    balances.points_monthly_totals,
    balances.unspent_points_aging,
    modules.module_pairs,
    modules.module_paths,
    points_steps.full_ledger,
    points_steps.unlock_counts,
    points_steps.completed_counts,
    points_steps.qualifying_lines,
    loading.validate_pages,
    loading.read_campaigns,
    loading.read_campaign_details,
    loading.read_metrics,
    loading.read_audience_members,
    loading.read_event_pages,
    loading.tag_email_events,
    loading.merge_email_events,
    events.resolve_metrics,
    campaigns.latest_sent_campaigns,
    campaigns.campaign_windows,
    audiences.resolve_audiences,
    audiences.campaign_recipients,
    audiences.audience_overlap,
    attribution.event_campaign_matches,
    attribution.attribution_match_counts,
    attribution.campaign_profile_engagement,
    attribution.single_campaign_attribution,
    attribution.approx_open_delay_quantiles,
    engagement.campaign_engagement,
    engagement.engagement_horizons,
    runs.engagement_run_summary,
    conversions.campaign_conversions,
    engagement.domain_engagement,
    engagement.campaign_performance,
    engagement.campaign_login_response,
    recipients.engagement_by_weeks,
    recipients.unengaged_recipients,
    reading.click_open_lag,
    reading.engagement_by_hour,
    reading.top_links,
    reading.event_property_drift,
    reading.approx_email_reach,
    email_steps.report_window_events,
    email_steps.attributed_events,
    email_steps.credited_engagement,
    email_steps.email_totals,
    email_steps.credited_emails,
    email_steps.mailed_emails,
    profiles.member_attributes,
    profiles.member_overview,
    lifecycle.member_funnel,
    lifecycle.dormant_subscribers,
    lifecycle.login_subscription_state,
    identity.duplicate_accounts,
    identity.duplicate_account_groups,
    identity.mailing_list_gaps,
    identity.identity_clusters,
    snapshot.source_snapshot,
    audits.orphan_audit,
    audits.repeated_meta_audit,
    audits.double_entry_audit,
    audits.late_arrival_audit,
    churn.churn_risk,
    opens.open_propensity,
    opens.automated_open_detection,
    segments.member_segments,
    recommendations.module_recommendations,
    login_models.login_forecast,
    login_models.login_anomaly_scores,
    takeovers.takeover_risk,
    scanners.scanner_profiles,
)

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job for job in _BATCH_JOBS
}

LIVE_TABLES: dict[str, type[LiveTable]] = {
    "stream_login_report": LiveLoginReport,
    "stream_failed_login_alerts": FailedLoginAlerts,
    "stream_event_ingest": EventIngest,
    "stream_daily_email_activity": DailyEmailActivity,
    "stream_reading_sessions": ReadingSessions,
    "stream_campaign_engagement": LiveCampaignEngagement,
    "stream_points_balances": LivePointsBalances,
    "stream_completion_milestones": CompletionMilestones,
}
