-- Spend in the week of 2024-12-31 (within the range) against each account's weekly budget.
WITH r AS (
    SELECT account_id, expense_date,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
a AS (SELECT account_id,
             coalesce(sum(total) FILTER (WHERE expense_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05'), 0) AS weekly_spend
      FROM r GROUP BY account_id)
SELECT a.account_id, CAST(coalesce(s.budget_per_week, 1000) AS INTEGER) AS weekly_budget,
       CAST(a.weekly_spend AS DECIMAL(18,2)) AS weekly_spend,
       CASE WHEN coalesce(s.budget_per_week, 1000) > 0
            THEN CAST(a.weekly_spend AS DOUBLE) / CAST(coalesce(s.budget_per_week, 1000) AS DOUBLE) * 100
            ELSE 0.0 END AS burn_rate
FROM a LEFT JOIN account_settings s ON a.account_id = s.account_id
