"""Log report runs and rebuild reports whose source data has changed."""
