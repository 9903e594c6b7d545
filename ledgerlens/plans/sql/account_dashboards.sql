-- Every account's headline over its own preset range, budget and sensitivity (as of 2024-12-31).
WITH acc AS (SELECT DISTINCT account_id FROM daily_expenses),
rng AS (
    SELECT acc.account_id, coalesce(s.date_preset, 'Last 30 days') AS date_preset,
           CASE WHEN s.date_preset = 'Custom' AND s.custom_start IS NOT NULL AND s.custom_end IS NOT NULL THEN s.custom_start
                WHEN s.date_preset = 'Last 90 days' THEN DATE '2024-12-31' - 90
                WHEN s.date_preset = 'Last 6 months' THEN DATE '2024-12-31' - 180
                WHEN s.date_preset = 'Year to Date' THEN DATE '2024-01-01'
                ELSE DATE '2024-12-31' - 30 END AS start_date,
           CASE WHEN s.date_preset = 'Custom' AND s.custom_start IS NOT NULL AND s.custom_end IS NOT NULL THEN s.custom_end
                ELSE DATE '2024-12-31' END AS end_date,
           coalesce(s.budget_per_week, 1000) AS weekly_budget, coalesce(s.sensitivity, 5) AS sensitivity
    FROM acc LEFT JOIN account_settings s ON acc.account_id = s.account_id),
rows_ AS (
    SELECT e.account_id, e.expense_date, rng.date_preset, rng.start_date, rng.end_date, rng.weekly_budget, rng.sensitivity,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses e JOIN rng ON e.account_id = rng.account_id
    WHERE e.expense_date BETWEEN rng.start_date AND rng.end_date),
d AS (SELECT account_id, expense_date, sum(total) AS total FROM rows_ GROUP BY account_id, expense_date),
f AS (
    SELECT account_id, any_value(start_date) AS start_date, any_value(end_date) AS end_date,
           any_value(weekly_budget) AS weekly_budget, sum(total) AS total_spend, count(*) AS transactions_count,
           count(DISTINCT expense_date) AS total_days, stddev_samp(CAST(total AS DOUBLE)) AS volatility,
           coalesce(sum(total) FILTER (WHERE expense_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'), 0) AS weekly_spend
    FROM rows_ GROUP BY account_id),
f2 AS (
    SELECT *, CAST(total_spend AS DOUBLE) / total_days AS avg_daily,
           CASE WHEN weekly_budget > 0 THEN CAST(weekly_spend AS DOUBLE) / CAST(weekly_budget AS DOUBLE) * 100 ELSE 0.0 END AS burn_rate
    FROM f),
b AS (SELECT account_id, min(expense_date) AS lo, max(expense_date) AS hi FROM d GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS expense_date FROM b),
s AS (SELECT g.account_id, g.expense_date, coalesce(d.total, 0) AS total
      FROM g LEFT JOIN d ON g.account_id = d.account_id AND g.expense_date = d.expense_date),
st AS (SELECT *, avg(CAST(total AS DOUBLE)) OVER w AS mean, stddev_samp(CAST(total AS DOUBLE)) OVER w AS raw_sd
       FROM s WINDOW w AS (PARTITION BY account_id)),
z AS (SELECT st.account_id, (CAST(total AS DOUBLE) - mean) / CASE WHEN raw_sd > 0 THEN raw_sd ELSE 1.0 END AS z, rng.sensitivity
      FROM st JOIN rng ON st.account_id = rng.account_id),
an AS (SELECT account_id, count(*) FILTER (WHERE abs(z) > sensitivity / 5.0) AS anomaly_days FROM z GROUP BY account_id)
SELECT f2.account_id, start_date, end_date, CAST(total_spend AS DECIMAL(18,2)) AS total_spend,
       CAST(transactions_count AS BIGINT) AS transactions_count, CAST(total_days AS BIGINT) AS total_days,
       avg_daily, volatility, CAST(weekly_spend AS DECIMAL(18,2)) AS weekly_spend, burn_rate,
       CASE WHEN burn_rate > 120 THEN 'Overspending' WHEN burn_rate > 90 THEN 'Near Limit'
            WHEN volatility > avg_daily * 0.7 THEN 'Volatile' WHEN avg_daily < 20 THEN 'Frugal' ELSE 'Balanced' END AS profile,
       CAST(coalesce(an.anomaly_days, 0) AS BIGINT) AS anomaly_days
FROM f2 LEFT JOIN an ON f2.account_id = an.account_id
