-- Weekly totals (labelled by Sunday) per account over the whole ledger, weeks with rows only.
SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS BIGINT) AS entries
FROM daily_expenses GROUP BY ALL
