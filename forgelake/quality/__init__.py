"""Data quality: declarative checks on the models and audits of the upstream pipeline stages."""
