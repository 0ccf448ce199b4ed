"""Statistical models and forecasts."""
