"""A Spark warehouse for code-hosting activity: repositories, commits and pull requests.

API responses are landed as JSON files, appended to bronze tables, typed and deduplicated into silver and
modelled as a gold star schema. Checks, profiles, reports and predictions are built on those layers.
"""

__version__ = "0.1.0"
