-- Up to three findings per account, in the order category, budget, trend.
WITH f1 AS (WITH c AS (
    SELECT account_id, sum(coalesce(transport, 0)) AS transport, sum(coalesce(food, 0)) AS food,
           sum(coalesce(data, 0)) AS data, sum(coalesce(other, 0)) AS other
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id),
l AS (
    SELECT account_id, 'transport' AS category, 1 AS position, transport AS amount, transport + food + data + other AS total FROM c
    UNION ALL SELECT account_id, 'food', 2, food, transport + food + data + other FROM c
    UNION ALL SELECT account_id, 'data', 3, data, transport + food + data + other FROM c
    UNION ALL SELECT account_id, 'other', 4, other, transport + food + data + other FROM c),
t AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, position) AS rn FROM l WHERE total > 0),
top AS (SELECT account_id, category, amount, CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share FROM t WHERE rn = 1)
SELECT account_id, category, CAST(amount AS DECIMAL(18,2)) AS amount, share,
       upper(substr(category, 1, 1)) || substr(category, 2) || ' is ' || printf('%.0f', share) || '% of spending' AS message,
       'Set a budget for ' || category AS suggestion
FROM top WHERE share > 40),
f2 AS (WITH r AS (
    SELECT account_id, expense_date,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses),
cur AS (SELECT * FROM r WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
d AS (SELECT account_id, expense_date, sum(total) AS total FROM cur GROUP BY account_id, expense_date),
rows_ AS (SELECT account_id, sum(total) AS total_spend, count(*) AS transactions_count,
                 stddev_samp(CAST(total AS DOUBLE)) AS volatility,
                 coalesce(sum(total) FILTER (WHERE expense_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'), 0) AS weekly_spend
          FROM cur GROUP BY account_id),
days AS (SELECT account_id, count(*) AS total_days, CAST(sum(total) AS DOUBLE) / count(*) AS avg_daily,
                max(total) AS max_daily FROM d GROUP BY account_id),
prev AS (SELECT account_id, sum(total) AS previous_spend FROM r
         WHERE expense_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY account_id),
fig0 AS (
    SELECT rows_.account_id, rows_.total_spend, rows_.transactions_count, days.total_days, days.avg_daily,
           days.max_daily, rows_.volatility, rows_.weekly_spend, coalesce(s.budget_per_week, 1000) AS weekly_budget,
           coalesce(prev.previous_spend, 0) AS previous_spend
    FROM rows_ JOIN days ON rows_.account_id = days.account_id
    LEFT JOIN prev ON rows_.account_id = prev.account_id
    LEFT JOIN account_settings s ON rows_.account_id = s.account_id),
fig AS (
    SELECT *,
           CASE WHEN weekly_budget > 0 THEN CAST(weekly_spend AS DOUBLE) / CAST(weekly_budget AS DOUBLE) * 100 ELSE 0.0 END AS burn_rate,
           total_spend - previous_spend AS spend_change,
           CASE WHEN previous_spend > 0 THEN CAST(total_spend - previous_spend AS DOUBLE) / CAST(previous_spend AS DOUBLE) * 100
                ELSE 0.0 END AS spend_change_pct
    FROM fig0),
prof AS (
    SELECT *,
           CASE WHEN burn_rate > 120 THEN 'Overspending'
                WHEN burn_rate > 90 THEN 'Near Limit'
                WHEN volatility > avg_daily * 0.7 THEN 'Volatile'
                WHEN avg_daily < 20 THEN 'Frugal'
                ELSE 'Balanced' END AS profile
    FROM fig)
SELECT account_id, burn_rate, 6 AS days_left,
       CAST(CAST(weekly_budget AS DECIMAL(18,2)) - total_spend AS DOUBLE) / 6 AS daily_limit,
       CAST(weekly_spend - weekly_budget AS DECIMAL(18,2)) AS overspend,
       printf('%.0f', burn_rate) || '% of the weekly budget is spent' AS message,
       'Over by ₵' || printf('%.2f', CAST(weekly_spend - weekly_budget AS DECIMAL(18,2))) || ' with 6 days left' AS suggestion
FROM prof WHERE burn_rate > 100),
f3 AS (WITH r AS (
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
FROM tr WHERE abs(change_pct) > 10),
found AS (
    SELECT account_id, 1 AS o, 'category' AS type, message, suggestion FROM f1
    UNION ALL SELECT account_id, 2, 'budget', message, suggestion FROM f2
    UNION ALL SELECT account_id, 3, 'trend', message, suggestion FROM f3)
SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY o) AS INTEGER) AS position, type, message, suggestion
FROM found
