-- Whole-ledger rows of the 30 days before 2024-12-01.
SELECT account_id, entry_id, expense_date, transport, food, data, other, description,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30'
