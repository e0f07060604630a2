"""DataFrame operators for keyed logs: ordered scans, tables, joins and windows."""
