"""Truck stock and registrations, from delivered cross-tabs."""
