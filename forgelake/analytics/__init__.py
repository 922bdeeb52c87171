"""Analytics for repositories, pull requests, commits and contributors."""
