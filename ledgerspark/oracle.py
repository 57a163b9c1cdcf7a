"""DuckDB SQL stating what a query returns, gathered by query name.

Each statement lives beside the operator it describes and reads the stored
tables as views under their own names. The test suite runs both sides over
the same Parquet files and compares the rows.
"""

from __future__ import annotations

from ledgerspark.operators import cashflow, forecast, habits, monthly, profile


def reference_sql() -> dict[str, str]:
    return {
        "cashflow_summary": cashflow.CASHFLOW_SUMMARY_SQL,
        "category_breakdown": cashflow.CATEGORY_BREAKDOWN_SQL,
        "category_confidence": cashflow.CATEGORY_CONFIDENCE_SQL,
        "top_category": cashflow.TOP_CATEGORY_SQL,
        "monthly_spending": cashflow.MONTHLY_SPENDING_SQL,
        "monthly_cashflow": cashflow.MONTHLY_CASHFLOW_SQL,
        "spending_trends": cashflow.SPENDING_TRENDS_SQL,
        "category_grid": cashflow.CATEGORY_GRID_SQL,
        "budget_vs_actual": cashflow.BUDGET_VS_ACTUAL_SQL,
        "amount_profile": profile.AMOUNT_PROFILE_SQL,
        "category_mix": profile.CATEGORY_MIX_SQL,
        "activity_profile": profile.ACTIVITY_PROFILE_SQL,
        "size_mix": profile.SIZE_MIX_SQL,
        "seasonality_profile": profile.SEASONALITY_PROFILE_SQL,
        "user_profile": profile.USER_PROFILE_SQL,
        "unusual_transactions": habits.UNUSUAL_TRANSACTIONS_SQL,
        "compare_with_peers": habits.COMPARE_WITH_PEERS_SQL,
        "category_flows": monthly.CATEGORY_FLOWS_SQL,
        "monthly_category_stats": monthly.MONTHLY_CATEGORY_STATS_SQL,
        "rolling_month_stats": monthly.ROLLING_MONTH_STATS_SQL,
        "forecast_features": monthly.FORECAST_FEATURES_SQL,
        "trainable_series": monthly.TRAINABLE_SERIES_SQL,
        "forecast_metrics": forecast.FORECAST_METRICS_SQL,
        "forecast_category": forecast.FORECAST_CATEGORY_SQL,
        "forecast_confidence": forecast.FORECAST_CONFIDENCE_SQL,
        "forecast_interval": forecast.FORECAST_INTERVAL_SQL,
        "fallback_forecast": forecast.FALLBACK_FORECAST_SQL,
        "budget_totals": forecast.BUDGET_TOTALS_SQL,
        "recent_average_forecast": forecast.RECENT_AVERAGE_FORECAST_SQL,
        "volume_average_forecast": forecast.VOLUME_AVERAGE_FORECAST_SQL,
    }
