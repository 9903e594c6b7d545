-- Range rows in the Monday-to-Sunday week of 2024-12-31 (2024-12-30 to 2025-01-05).
SELECT account_id, entry_id, expense_date, transport, food, data, other, description,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND expense_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'
