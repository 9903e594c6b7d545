-- Weekly category spend in long form, four rows per account and week.
WITH r AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           coalesce(transport, 0) AS transport, coalesce(food, 0) AS food,
           coalesce(data, 0) AS data, coalesce(other, 0) AS other
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
w AS (SELECT account_id, week_end, sum(transport) AS transport, sum(food) AS food, sum(data) AS data,
             sum(other) AS other FROM r GROUP BY account_id, week_end),
b AS (SELECT account_id, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM b),
f AS (SELECT g.account_id, g.week_end, coalesce(w.transport, 0) AS transport, coalesce(w.food, 0) AS food,
             coalesce(w.data, 0) AS data, coalesce(w.other, 0) AS other
      FROM g LEFT JOIN w ON g.account_id = w.account_id AND g.week_end = w.week_end)
SELECT account_id, week_end, 'transport' AS category, CAST(transport AS DECIMAL(18,2)) AS amount FROM f
UNION ALL SELECT account_id, week_end, 'food', CAST(food AS DECIMAL(18,2)) FROM f
UNION ALL SELECT account_id, week_end, 'data', CAST(data AS DECIMAL(18,2)) FROM f
UNION ALL SELECT account_id, week_end, 'other', CAST(other AS DECIMAL(18,2)) FROM f
