-- Median weekly spend per category over the 12 weeks to 2024-12-29, raised to a multiple of 50.
WITH w AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           sum(coalesce(transport, 0)) AS transport, sum(coalesce(food, 0)) AS food, sum(coalesce(data, 0)) AS data,
           sum(coalesce(other, 0)) AS other
    FROM daily_expenses WHERE expense_date BETWEEN DATE '2024-10-07' AND DATE '2024-12-29' GROUP BY ALL),
first AS (SELECT account_id, min(week_end) AS first_week FROM w GROUP BY account_id),
weeks AS (SELECT account_id, CAST(unnest(generate_series(first_week, DATE '2024-12-29', INTERVAL 7 DAY)) AS DATE) AS week_end FROM first),
full_weeks AS (
    SELECT weeks.account_id, coalesce(transport, 0) AS transport, coalesce(food, 0) AS food, coalesce(data, 0) AS data,
           coalesce(other, 0) AS other
    FROM weeks LEFT JOIN w ON weeks.account_id = w.account_id AND weeks.week_end = w.week_end),
m AS (SELECT account_id, CAST(ceil(median(CAST(transport AS DOUBLE)) / 50) * 50 AS BIGINT) AS transport,
             CAST(ceil(median(CAST(food AS DOUBLE)) / 50) * 50 AS BIGINT) AS food,
             CAST(ceil(median(CAST(data AS DOUBLE)) / 50) * 50 AS BIGINT) AS data,
             CAST(ceil(median(CAST(other AS DOUBLE)) / 50) * 50 AS BIGINT) AS other FROM full_weeks GROUP BY account_id)
SELECT m.account_id, transport, food, data, other, transport + food + data + other AS suggested_budget,
       CAST(coalesce(s.budget_per_week, 1000) AS INTEGER) AS current_budget
FROM m LEFT JOIN account_settings s ON m.account_id = s.account_id
