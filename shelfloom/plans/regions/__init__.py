"""Regional sales analysis: provinces, cities, untapped markets and channel comparison."""
