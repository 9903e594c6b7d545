-- Stored ledger rows dated 2024-12-01 to 2024-12-31, both included.
SELECT account_id, entry_id, expense_date, transport, food, data, other, description
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
