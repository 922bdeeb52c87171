"""Data sources and storage layers: the API, the landing zone, bronze and the published tables."""
