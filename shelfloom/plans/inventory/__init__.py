"""Inventory levels, days of supply and recommended actions."""
