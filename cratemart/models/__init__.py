"""Sales models: clustering, churn, demand, price elasticity, seasonality and recommendations."""
