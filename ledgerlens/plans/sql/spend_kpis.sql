-- Total spend, entries, distinct dates and sample deviation of row totals per account.
WITH r AS (
    SELECT account_id, expense_date,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31')
SELECT account_id, CAST(sum(total) AS DECIMAL(18,2)) AS total_spend, CAST(count(*) AS BIGINT) AS transactions_count,
       CAST(count(DISTINCT expense_date) AS BIGINT) AS total_days, stddev_samp(CAST(total AS DOUBLE)) AS volatility
FROM r GROUP BY account_id
