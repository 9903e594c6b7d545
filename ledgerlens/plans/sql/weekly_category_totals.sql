-- Category sums and total per week (labelled by its Sunday), empty weeks 0.
WITH r AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           coalesce(transport, 0) AS transport, coalesce(food, 0) AS food,
           coalesce(data, 0) AS data, coalesce(other, 0) AS other
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
w AS (SELECT account_id, week_end, sum(transport) AS transport, sum(food) AS food, sum(data) AS data,
             sum(other) AS other FROM r GROUP BY account_id, week_end),
b AS (SELECT account_id, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM b)
SELECT g.account_id, g.week_end,
       CAST(coalesce(w.transport, 0) AS DECIMAL(18,2)) AS transport,
       CAST(coalesce(w.food, 0) AS DECIMAL(18,2)) AS food,
       CAST(coalesce(w.data, 0) AS DECIMAL(18,2)) AS data,
       CAST(coalesce(w.other, 0) AS DECIMAL(18,2)) AS other,
       CAST(coalesce(w.transport + w.food + w.data + w.other, 0) AS DECIMAL(18,2)) AS total
FROM g LEFT JOIN w ON g.account_id = w.account_id AND g.week_end = w.week_end
