SELECT * EXCLUDE (edition, attributes, commit_span) FROM overview_by_edition WHERE edition = 'quarter'
