-- Every date from each account's first to last observed range date, 0 where empty.
WITH d AS (
    SELECT account_id, expense_date,
           sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, expense_date),
b AS (SELECT account_id, min(expense_date) AS lo, max(expense_date) AS hi FROM d GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS expense_date FROM b)
SELECT g.account_id, g.expense_date, CAST(coalesce(d.total, 0) AS DECIMAL(18,2)) AS total, d.total IS NOT NULL AS observed
FROM g LEFT JOIN d ON g.account_id = d.account_id AND g.expense_date = d.expense_date
