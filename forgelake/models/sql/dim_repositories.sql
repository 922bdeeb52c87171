SELECT * EXCLUDE (repository_name) FROM stg_repositories
