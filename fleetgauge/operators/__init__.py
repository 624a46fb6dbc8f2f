"""Reusable, domain-agnostic transformations with no vehicle, charger or train logic.

Counts are aggregated before window functions are applied, so window partition size is bounded by
the calendar, a code list or the size of a worksheet, regardless of how many input rows share a key.
"""
