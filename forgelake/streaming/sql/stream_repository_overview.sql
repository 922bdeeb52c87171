SELECT * FROM mart_repository_overview
