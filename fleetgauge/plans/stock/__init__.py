"""Vehicle stock figures. Stock is a point-in-time measure and is never summed over time."""
