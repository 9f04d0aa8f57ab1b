"""Data quality: metrics, checks, profiles, suggestions and reports on past results."""
