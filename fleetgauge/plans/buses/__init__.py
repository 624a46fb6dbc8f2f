"""Bus stock and quarterly registrations, from delivered workbooks."""
