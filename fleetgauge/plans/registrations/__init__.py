"""Figures on new registrations, a flow measure that is additive over time."""
