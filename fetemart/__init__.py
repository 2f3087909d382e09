"""Warehouse loads, data quality, imputation and forecasts for an event-booking marketplace."""
