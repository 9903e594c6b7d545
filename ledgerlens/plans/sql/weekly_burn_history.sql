-- Each week of the range against the account's weekly budget setting.
WITH r AS (
    SELECT account_id, expense_date + CAST(7 - isodow(expense_date) AS INTEGER) AS week_end,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
w AS (SELECT account_id, week_end, sum(total) AS total, count(*) AS entries FROM r GROUP BY account_id, week_end),
b AS (SELECT account_id, min(week_end) AS lo, max(week_end) AS hi FROM w GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week_end FROM b),
wt AS (SELECT g.account_id, g.week_end, CAST(coalesce(w.total, 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(w.entries, 0) AS BIGINT) AS entries
FROM g LEFT JOIN w ON g.account_id = w.account_id AND g.week_end = w.week_end),
bw AS (SELECT wt.*, CAST(coalesce(s.budget_per_week, 1000) AS INTEGER) AS weekly_budget FROM wt
       LEFT JOIN account_settings s ON wt.account_id = s.account_id)
SELECT account_id, week_end, total, weekly_budget,
       CASE WHEN weekly_budget > 0 THEN CAST(total AS DOUBLE) / CAST(weekly_budget AS DOUBLE) * 100 ELSE 0.0 END AS burn_rate,
       CASE WHEN weekly_budget > 0 THEN CAST(total AS DOUBLE) / CAST(weekly_budget AS DOUBLE) * 100 ELSE 0.0 END > 100 AS over_budget
FROM bw
