"""Train punctuality and kilometres between failures."""
