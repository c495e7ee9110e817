"""DataFrame transformations, from cleaning through to the daily report."""
