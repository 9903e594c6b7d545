-- Mean of each date's total and up to six earlier dates with rows.
WITH d AS (
    SELECT account_id, expense_date,
           CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, expense_date)
SELECT account_id, expense_date, total,
       CAST(sum(total) OVER w AS DOUBLE) / count(*) OVER w AS moving_avg
FROM d
WINDOW w AS (PARTITION BY account_id ORDER BY expense_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
