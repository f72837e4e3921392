"""Marketplace analysis: brands, pricing and keyword performance."""
