WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY repo_name) AS accounts
    FROM (SELECT DISTINCT repo_name, account FROM account_activity)
)
SELECT a.repo_name AS repo_a, b.repo_name AS repo_b, count(*) AS shared_accounts, a.accounts AS accounts_a,
    b.accounts AS accounts_b, count(*) / (a.accounts + b.accounts - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (account)
WHERE a.repo_name < b.repo_name
GROUP BY repo_a, repo_b, accounts_a, accounts_b
HAVING count(*) >= 2
