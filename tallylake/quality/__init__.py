"""Data quality checks for the deliveries, the lake and the served table."""
