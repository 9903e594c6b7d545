-- Mean, highest and lowest daily spend over dates with rows.
WITH d AS (
    SELECT account_id, expense_date,
           sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, expense_date)
SELECT account_id, CAST(sum(total) AS DOUBLE) / count(*) AS avg_daily,
       CAST(max(total) AS DECIMAL(18,2)) AS max_daily, CAST(min(total) AS DECIMAL(18,2)) AS min_daily
FROM d GROUP BY account_id
