"""Data preparation: clean and enrich the raw sheets, and export the resulting datasets."""
