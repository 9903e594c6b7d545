-- Spend by weekday and ISO week (merged across years), long form.
WITH r AS (
    SELECT account_id, CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week,
           CAST(weekofyear(expense_date) AS INTEGER) AS week_number,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
cells AS (SELECT account_id, day_of_week, week_number, sum(total) AS total FROM r GROUP BY ALL),
weeks AS (SELECT DISTINCT account_id, week_number FROM r),
dows AS (SELECT DISTINCT account_id, day_of_week FROM r),
grid AS (SELECT account_id, week_number, unnest(range(0, 7)) AS day_of_week FROM weeks),
hm AS (
    SELECT g.account_id, CAST(g.day_of_week AS INTEGER) AS day_of_week,
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][g.day_of_week + 1] AS day_name,
           g.week_number,
           CASE WHEN dw.day_of_week IS NOT NULL THEN CAST(coalesce(c.total, 0) AS DECIMAL(18,2)) END AS total
    FROM grid g
    LEFT JOIN cells c ON c.account_id = g.account_id AND c.day_of_week = g.day_of_week AND c.week_number = g.week_number
    LEFT JOIN dows dw ON dw.account_id = g.account_id AND dw.day_of_week = g.day_of_week)
SELECT account_id, day_of_week, day_name, week_number, total FROM hm
