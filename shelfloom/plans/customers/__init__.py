"""Dealer scoring, segmentation and purchase behaviour."""
