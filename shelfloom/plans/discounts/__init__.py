"""Discount planning for products uploaded by merchants."""
