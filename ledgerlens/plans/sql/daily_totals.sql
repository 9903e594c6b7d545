-- Spend per account and date with rows in the range.
SELECT account_id, expense_date,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, expense_date
