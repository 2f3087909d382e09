"""Cancellation rates, their models and the cancellation dashboard."""
