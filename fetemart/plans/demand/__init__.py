"""Demand series, forecasts, backtests and the demand dashboard."""
