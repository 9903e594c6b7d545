-- Rows of each table before and after account 6990000017 is erased; a table always has a row here.
WITH r AS (
SELECT 'daily_expenses' AS table_name, account_id FROM daily_expenses
UNION ALL SELECT 'daily_budget' AS table_name, account_id FROM daily_budget
UNION ALL SELECT 'weekly_budget' AS table_name, account_id FROM weekly_budget
UNION ALL SELECT 'expense_submissions' AS table_name, account_id FROM expense_submissions
UNION ALL SELECT 'budget_submissions' AS table_name, account_id FROM budget_submissions
UNION ALL SELECT 'account_settings' AS table_name, account_id FROM account_settings)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE account_id = 6990000017) AS rows_erased,
       count(*) FILTER (WHERE account_id IS DISTINCT FROM 6990000017) AS rows_left
FROM r GROUP BY table_name
