"""Models fitted to the cubes: curves, seasonal factors, peer groups and forecasts."""
