"""The three ingested entity types and their bronze table names."""

ENTITIES = ("repositories", "commits", "pull_requests")


def bronze_table_name(entity: str) -> str:
    return f"raw_{entity}"


BRONZE_TABLES = tuple(bronze_table_name(entity) for entity in ENTITIES)
