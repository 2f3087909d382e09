"""Jobs that load sheet exports into staging tables and export data to downstream systems."""
