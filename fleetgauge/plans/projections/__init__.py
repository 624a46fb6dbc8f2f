"""Projected stock, sales and emissions."""
