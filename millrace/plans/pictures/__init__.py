"""Inventory reports for an image directory."""
