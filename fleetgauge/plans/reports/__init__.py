"""Report jobs, each publishing its figure tables together in one output folder."""
