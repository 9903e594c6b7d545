-- Week-over-week changes larger than 10%.
WITH r AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
w AS (SELECT account_id, week_end, sum(total) AS total FROM r GROUP BY account_id, week_end),
b AS (SELECT account_id, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY account_id),
wow AS (
    SELECT b.account_id,
           coalesce((SELECT w.total FROM w WHERE w.account_id = b.account_id AND w.week_end = b.hi), 0) AS last_total,
           coalesce((SELECT w.total FROM w WHERE w.account_id = b.account_id AND w.week_end = b.hi - 7), 0) AS previous_total
    FROM b WHERE date_diff('day', b.lo, b.hi) >= 14),
tr AS (
    SELECT account_id,
           CASE WHEN previous_total > 0 THEN CAST(last_total - previous_total AS DOUBLE) / CAST(previous_total AS DOUBLE) * 100
                ELSE 0.0 END AS change_pct
    FROM wow)
SELECT account_id, change_pct, CASE WHEN change_pct > 0 THEN 'increased' ELSE 'decreased' END AS direction,
       'Spending ' || CASE WHEN change_pct > 0 THEN 'increased' ELSE 'decreased' END || ' ' || printf('%.0f', abs(change_pct))
       || '% week over week' AS message,
       'Check what changed' AS suggestion
FROM tr WHERE abs(change_pct) > 10
