"""Statistical models of the forecasts, trained and applied on Spark."""
