"""Market basket analysis and bundle recommendations."""
