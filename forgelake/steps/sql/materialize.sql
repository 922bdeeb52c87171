SELECT * FROM stg_repositories
