"""The star schema: thirteen dimensions and the reservation fact tables."""
