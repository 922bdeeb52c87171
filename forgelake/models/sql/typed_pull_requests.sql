-- Every bronze pull-request row in the columns of its staging model.
SELECT {integer id} AS pr_id, repo_name, {integer number} AS pr_number, {text title} AS title,
    {text state} AS state, coalesce({text user.login}, 'Unknown') AS author_username,
    {text merged_at} IS NOT NULL AS is_merged, {time created_at} AS created_at, {time updated_at} AS updated_at,
    {time closed_at} AS closed_at, {time merged_at} AS merged_at, ingested_at AS staged_at, recency, payload
FROM bronze_records
WHERE table_name = 'raw_pull_requests'
