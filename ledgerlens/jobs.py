"""Catalogue of the jobs that run over a ledger root, by name.

Every job takes ``(spark, root)`` plus optional keyword parameters and returns a
DataFrame; see ``ledgerlens.plans`` for what each computes.
"""

from __future__ import annotations

from ledgerlens.plans import (anomaly_views, budget_views, dashboard_refresh, export_jobs, findings, habit_views,
                             ingest_jobs, model_views, stream_jobs, upkeep_jobs, views)

JOBS = {
    # Ledger preparation
    "prepared_ledger": views.prepared_ledger,
    "row_total": views.row_total,
    "calendar_columns": views.calendar_columns,
    "filter_date_range": views.filter_date_range,
    "filter_date_preset": views.filter_date_preset,
    "current_week_entries": views.current_week_entries,
    "previous_period_entries": views.previous_period_entries,
    "load_tables": export_jobs.load_tables_expenses,
    # Series
    "daily_totals": views.daily_totals,
    "daily_category_totals": views.daily_category_totals,
    "fill_daily_gaps": views.fill_daily_gaps,
    "cumulative_spend": views.cumulative_spend,
    "moving_average": views.moving_average,
    "daily_timeline": views.daily_timeline,
    "weekly_totals": views.weekly_totals,
    "weekly_category_totals": views.weekly_category_totals,
    "weekly_category_trend": views.weekly_category_trend,
    "week_over_week": views.week_over_week,
    "monthly_totals": views.monthly_totals,
    # Figures
    "spend_kpis": views.spend_kpis,
    "daily_spend_stats": views.daily_spend_stats,
    "burn_rate": views.burn_rate,
    "period_comparison": views.period_comparison,
    "spending_profile": views.spending_profile,
    "dashboard_overview": views.dashboard_overview,
    "account_dashboards": views.account_dashboards,
    "summary_statistics": export_jobs.summary_statistics,
    "publish_dashboard": dashboard_refresh.publish_dashboard,
    "period_summary": export_jobs.period_summary,
    # Breakdowns
    "weekday_profile": views.weekday_profile,
    "category_totals": views.category_totals,
    "category_share": views.category_share,
    "daily_spend_histogram": views.daily_spend_histogram,
    "calendar_heatmap": views.calendar_heatmap,
    "calendar_heatmap_wide": views.calendar_heatmap_wide,
    # Anomalies
    "daily_zscores": anomaly_views.daily_zscores,
    "flag_anomalies": anomaly_views.flag_anomalies,
    "anomaly_details": anomaly_views.anomaly_details,
    "anomaly_entries": anomaly_views.anomaly_entries,
    "anomaly_top_categories": anomaly_views.anomaly_top_categories,
    "anomaly_descriptions": anomaly_views.anomaly_descriptions,
    "anomaly_report": anomaly_views.anomaly_report,
    # Insights
    "dominant_category": findings.dominant_category,
    "budget_alert": findings.budget_alert,
    "trend_insight": findings.trend_insight,
    "peak_weekday": findings.peak_weekday,
    "weekend_ratio": findings.weekend_ratio,
    "insights": findings.insights,
    # Budgets and latest rows
    "weekly_budget_tracking": budget_views.weekly_budget_tracking,
    "daily_budget_tracking": budget_views.daily_budget_tracking,
    "weekly_burn_history": budget_views.weekly_burn_history,
    "latest_entries": budget_views.latest_entries,
    "latest_budget_entries": budget_views.latest_budget_entries,
    "weekly_plan_cashflow": budget_views.weekly_plan_cashflow,
    "budget_adherence": budget_views.budget_adherence,
    "ledger_quality": budget_views.ledger_quality,
    # Habits and outlook
    "spend_by_description": habit_views.spend_by_description,
    "explain_spend_change": habit_views.explain_spend_change,
    "recurring_expenses": habit_views.recurring_expenses,
    "suggest_budgets": habit_views.suggest_budgets,
    "week_budget_outlook": habit_views.week_budget_outlook,
    # Models
    "forecast_daily_spend": model_views.forecast_daily_spend,
    "cluster_transactions": model_views.cluster_transactions,
    "isolation_forest_anomalies": model_views.isolation_forest_anomalies,
    # Ingest
    "parse_dates": ingest_jobs.parse_dates,
    "conform_categories": ingest_jobs.conform_categories,
    "validate_entries": ingest_jobs.validate_entries,
    "union_entries": ingest_jobs.union_entries,
    "ingest_expense_submissions": ingest_jobs.ingest_expense_submissions,
    "ingest_daily_budgets": ingest_jobs.ingest_daily_budgets,
    "ingest_weekly_budgets": ingest_jobs.ingest_weekly_budgets,
    "recover_rejected_expenses": ingest_jobs.recover_rejected_expenses,
    # Upkeep
    "clean_ledger": upkeep_jobs.clean_ledger,
    "erase_accounts": upkeep_jobs.erase_accounts,
    "sync_tables": upkeep_jobs.sync_tables,
    "compact_ledger": upkeep_jobs.compact_ledger,
    # Exports and backups
    "export_transactions_csv": export_jobs.export_transactions_csv,
    "export_report_bundle": export_jobs.export_report_bundle,
    "export_period_reports": export_jobs.export_period_reports,
    "snapshot_tables": export_jobs.snapshot_tables,
    # Streams
    "stream_expense_submissions": stream_jobs.stream_expense_submissions,
    "stream_budget_submissions": stream_jobs.stream_budget_submissions,
    "stream_budget_alerts": stream_jobs.stream_budget_alerts,
    "refresh_daily_totals": stream_jobs.refresh_daily_totals,
    "refresh_weekly_totals": stream_jobs.refresh_weekly_totals,
}
