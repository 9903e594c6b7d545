-- Each account's saved preset resolved to a range ending 2024-12-31, with its rows and spend.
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
    WHERE e.expense_date BETWEEN rng.start_date AND rng.end_date)
SELECT account_id, date_preset, start_date, end_date, CAST(count(*) AS BIGINT) AS entries,
       CAST(sum(total) AS DECIMAL(18,2)) AS total_spend
FROM rows_ GROUP BY account_id, date_preset, start_date, end_date
