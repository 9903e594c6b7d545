-- Entries, total and mean over rows per account and observed weekday.
SELECT account_id, CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week, any_value(dayname(expense_date)) AS day_name,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DOUBLE) / count(*) AS mean
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, isodow(expense_date)
