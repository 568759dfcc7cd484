"""Customer value, churn risk and daily action lists."""
