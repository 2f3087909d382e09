"""Business reports on providers, beneficiaries and the market."""
