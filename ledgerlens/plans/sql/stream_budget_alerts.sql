-- The first entry, in saving order, that takes an account's week over its weekly budget.
WITH e AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end, entry_id, min(expense_date) AS expense_date,
           sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
    FROM daily_expenses GROUP BY ALL),
r AS (
    SELECT e.*, CAST(coalesce(s.budget_per_week, 1000) AS INTEGER) AS weekly_budget,
           sum(total) OVER (PARTITION BY e.account_id, week_end ORDER BY entry_id) AS spent
    FROM e LEFT JOIN account_settings s ON e.account_id = s.account_id)
SELECT account_id, week_end, weekly_budget, entry_id, expense_date, CAST(spent AS DECIMAL(18,2)) AS spent
FROM r WHERE weekly_budget > 0 AND spent > weekly_budget
QUALIFY row_number() OVER (PARTITION BY account_id, week_end ORDER BY entry_id) = 1
