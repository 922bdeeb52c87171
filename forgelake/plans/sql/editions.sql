-- The days at which the queries look back: the quarters, the start of the last batch, and after everything.
SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01', '2024-12-01', '9999-12-31']::DATE[]) AS as_of,
    unnest(['quarter', 'quarter', 'quarter', 'quarter', 'before', 'after']) AS edition
