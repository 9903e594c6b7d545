-- Each account's six stored daily budgets with the largest entry ids.
SELECT account_id, CAST(position AS INTEGER) AS position, entry_id, budget_date, budget_amount
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY entry_id DESC) AS position FROM daily_budget)
WHERE position <= 6
