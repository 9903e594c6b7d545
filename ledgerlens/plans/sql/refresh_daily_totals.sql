-- Daily totals per account over the whole ledger.
SELECT account_id, expense_date,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total
FROM daily_expenses GROUP BY account_id, expense_date
