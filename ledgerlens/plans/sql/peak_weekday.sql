-- The weekday with the highest mean entry total, when over twice the lowest (null uplift for a 0 lowest).
WITH p AS (
    SELECT account_id, CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week, any_value(dayname(expense_date)) AS day_name,
           CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DOUBLE) / count(*) AS mean
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, isodow(expense_date)),
s AS (SELECT account_id, max(mean) AS hi, min(mean) AS lo, count(*) AS n FROM p GROUP BY account_id),
pk AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY mean DESC, day_of_week) AS rn FROM p),
q AS (
    SELECT pk.account_id, pk.day_of_week, pk.day_name, s.hi AS peak_mean,
           CASE WHEN s.lo <> 0 THEN (s.hi / s.lo - 1) * 100 END AS uplift
    FROM pk JOIN s ON pk.account_id = s.account_id
    WHERE pk.rn = 1 AND s.n >= 2 AND s.hi > 0 AND (s.lo = 0 OR s.hi / s.lo > 2))
SELECT account_id, day_of_week, day_name, peak_mean, uplift,
       CASE WHEN uplift IS NULL THEN day_name || ' is the peak day'
            ELSE day_name || ' is the peak day (+' || printf('%.0f', uplift) || '%)' END AS message
FROM q
