SELECT * FROM project_rename WHERE pr_id IS NOT NULL
