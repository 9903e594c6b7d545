-- Each stored row's total, nulls counted as 0.
SELECT account_id, entry_id,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total
FROM daily_expenses
