"""Every job in one namespace. Each takes ``(spark, source)`` and returns a DataFrame."""

from pricewarden.plans.detection.findings import (
    append_new_breaches,
    collapse_repeated_findings,
    detect_anomalies,
    rescore_findings,
)
from pricewarden.plans.detection.models import (
    isolation_scores,
    lof_scores,
    nearest_fund_days,
    similar_days_in_asset_class,
)
from pricewarden.plans.detection.new_prices import (
    fit_fund_forests,
    score_new_prices_forest,
    score_new_prices_lof,
)
from pricewarden.plans.detection.rules import (
    breach_check,
    breach_episodes,
    clipped_z_outliers,
    peer_outliers,
    return_z_scores,
    stale_price_runs,
)
from pricewarden.plans.drills.injection import inject_errors
from pricewarden.plans.drills.planning import (
    draft_error_plan,
    sample_error_dates,
    trading_calendar,
    unmatched_plan_entries,
)
from pricewarden.plans.evaluation.backtests import (
    detector_agreement,
    injection_backtest,
)
from pricewarden.plans.evaluation.calibration import (
    regime_calibration,
    score_ranking_quality,
    z_threshold_sweep,
)
from pricewarden.plans.evaluation.error_kinds import error_kind_classifier
from pricewarden.plans.evaluation.risk_weights import fit_risk_weights
from pricewarden.plans.features.baselines import (
    catch_up_baselines,
    maintain_fund_baselines,
)
from pricewarden.plans.features.series import rebuild_nav_path, weekday_panel
from pricewarden.plans.feed.delivery import feed_intake_report, material_restatements
from pricewarden.plans.feed.screening import (
    approx_tail_cutoffs,
    feed_isolation_scores,
    feed_lof_scores,
    feed_message_jumps,
    feed_tail_flags,
)
from pricewarden.plans.loading.admission import create_strict_store
from pricewarden.plans.loading.funds import load_funds
from pricewarden.plans.loading.layout import cluster_prices, organize_store
from pricewarden.plans.quality.integrity import (
    column_constraint_report,
    key_uniqueness_report,
    orphan_rows,
)
from pricewarden.plans.quality.reconciliation import (
    price_reconciliation,
    threshold_audit,
)
from pricewarden.plans.quality.validation import validation_report
from pricewarden.plans.rationales.prompts import audit_prompts, finding_context
from pricewarden.plans.rationales.quota import explain_within_quota, simulate_quota_runs
from pricewarden.plans.rationales.replies import (
    parse_replies,
    rationale_cause_matrix,
    reply_status_counts,
)
from pricewarden.plans.rationales.text_model import request_model_replies
from pricewarden.plans.rationales.worklist import escalation_worklist, worklist_budget
from pricewarden.plans.rationales.writing import retry_rationales, write_rationales
from pricewarden.plans.reports.dashboard import (
    anomaly_dashboard,
    breach_summary,
    monthly_trend,
    nav_summary,
)
from pricewarden.plans.reports.editions import (
    publish_dashboard,
    simulate_dashboard_versions,
)
from pricewarden.plans.reports.figures import (
    approx_breach_reach,
    findings_per_fund,
    kpi_summary,
    top_findings_per_fund,
)
from pricewarden.plans.reports.names import query_store, simulate_catalog_queries
from pricewarden.plans.surveillance.catching_up import catch_up_store, simulate_catch_up
from pricewarden.plans.surveillance.recurring import (
    explain_new_findings,
    surveillance_update,
)
from pricewarden.plans.surveillance.restart import simulate_restart
from pricewarden.plans.surveillance.run import surveillance_run
from pricewarden.streaming.alerts import (
    stream_breach_alerts,
    stream_hourly_breaches,
    stream_z_alerts,
)
from pricewarden.streaming.prices import stream_features, stream_load_prices
from pricewarden.streaming.replies import (
    stream_rationales,
    stream_unanswered_escalations,
)

__all__ = sorted(name for name, job in globals().items() if callable(job))
