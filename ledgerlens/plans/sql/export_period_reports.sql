-- Both period reports: weekly totals by Sunday label and monthly totals by first day.
WITH wk AS (WITH r AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
w AS (SELECT account_id, week_end, sum(total) AS total, count(*) AS entries FROM r GROUP BY account_id, week_end),
b AS (SELECT account_id, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM b)
SELECT g.account_id, g.week_end, CAST(coalesce(w.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(w.entries, 0) AS BIGINT) AS entries
FROM g LEFT JOIN w ON g.account_id = w.account_id AND g.week_end = w.week_end),
mo AS (SELECT account_id, CAST(date_trunc('month', expense_date) AS DATE) AS month_start,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total,
       CAST(count(*) AS BIGINT) AS entries
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, CAST(date_trunc('month', expense_date) AS DATE))
SELECT account_id, 'Weekly Report' AS report, week_end AS period, total FROM wk
UNION ALL SELECT account_id, 'Monthly Report', month_start, total FROM mo
