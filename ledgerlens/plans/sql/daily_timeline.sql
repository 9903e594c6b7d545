-- Category sums, total, running total and 7-point moving average per account and date.
WITH d AS (
    SELECT account_id, expense_date,
           CAST(sum(coalesce(transport, 0)) AS DECIMAL(18,2)) AS transport,
           CAST(sum(coalesce(food, 0)) AS DECIMAL(18,2)) AS food,
           CAST(sum(coalesce(data, 0)) AS DECIMAL(18,2)) AS data,
           CAST(sum(coalesce(other, 0)) AS DECIMAL(18,2)) AS other,
           CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, expense_date)
SELECT account_id, expense_date, transport, food, data, other, total,
       CAST(sum(total) OVER (PARTITION BY account_id ORDER BY expense_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative,
       CAST(sum(total) OVER w AS DOUBLE) / count(*) OVER w AS moving_avg_7
FROM d
WINDOW w AS (PARTITION BY account_id ORDER BY expense_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
