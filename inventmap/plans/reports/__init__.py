"""Jobs that ingest class reports and population files and build the stored panel."""
