-- One row per backup dataset with the number of rows copied.
SELECT 'Daily_budget' AS dataset, 'daily_budget' AS source_table, CAST(count(*) AS BIGINT) AS rows FROM daily_budget
UNION ALL SELECT 'weekly_budget', 'weekly_budget', CAST(count(*) AS BIGINT) FROM weekly_budget
UNION ALL SELECT 'daily_expenses', 'daily_expenses', CAST(count(*) AS BIGINT) FROM daily_expenses
