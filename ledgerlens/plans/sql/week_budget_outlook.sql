-- Spend of the week to 2024-12-31, a Tuesday, with the Wednesday-to-Sunday spend of the 12 weeks before.
WITH r AS (
    SELECT account_id, expense_date, coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses WHERE expense_date BETWEEN DATE '2024-10-07' AND DATE '2024-12-31'),
first AS (SELECT account_id, min(expense_date + CAST(7 - isodow(expense_date) AS INTEGER)) AS first_week
          FROM r WHERE expense_date <= DATE '2024-12-29' GROUP BY account_id),
weeks AS (SELECT account_id, CAST(unnest(generate_series(first_week, DATE '2024-12-29', INTERVAL 7 DAY)) AS DATE) AS week_end FROM first),
rests AS (
    SELECT weeks.account_id, weeks.week_end, coalesce(sum(total), 0) AS rest
    FROM weeks LEFT JOIN r ON weeks.account_id = r.account_id AND r.expense_date BETWEEN weeks.week_end - 4 AND weeks.week_end
    GROUP BY ALL),
now AS (SELECT account_id, sum(total) AS spent FROM r WHERE expense_date >= DATE '2024-12-30' GROUP BY account_id),
j AS (
    SELECT rests.account_id, CAST(coalesce(s.budget_per_week, 1000) AS INTEGER) AS weekly_budget,
           CAST(coalesce(now.spent, 0) AS DECIMAL(18,2)) AS spent, rest
    FROM rests LEFT JOIN now ON rests.account_id = now.account_id LEFT JOIN account_settings s ON rests.account_id = s.account_id)
SELECT account_id, weekly_budget, spent, CAST(spent AS DOUBLE) + avg(CAST(rest AS DOUBLE)) AS expected, CAST(count(*) AS INTEGER) AS past_weeks,
       CAST(count(*) FILTER (WHERE weekly_budget > 0 AND spent + rest > weekly_budget) AS INTEGER) AS weeks_over,
       CAST(count(*) FILTER (WHERE weekly_budget > 0 AND spent + rest > weekly_budget) AS DOUBLE) / count(*) AS chance_over
FROM j GROUP BY account_id, weekly_budget, spent
