-- Accounts over their weekly budget in the week of 2024-12-31 (a Tuesday: 6 days left).
WITH r AS (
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
FROM prof WHERE burn_rate > 100
