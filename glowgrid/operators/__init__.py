"""DataFrame operators: ordered scans, census, geography, windows, alerts, joins, changes."""
