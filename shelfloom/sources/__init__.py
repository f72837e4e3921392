"""Readers for raw tables and writers for job results."""
