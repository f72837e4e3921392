"""Product sales analysis: profiles, daily time series and forecast features."""
