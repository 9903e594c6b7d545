-- Spend and entries per account and month with rows.
SELECT account_id, CAST(date_trunc('month', expense_date) AS DATE) AS month_start,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS BIGINT) AS entries
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, CAST(date_trunc('month', expense_date) AS DATE)
