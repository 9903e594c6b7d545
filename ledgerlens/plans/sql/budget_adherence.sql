-- Per account, budgeted days of December 2024 (latest non-null budget per date) and how
-- many stayed within budget.
WITH b AS (
    SELECT account_id, budget_date, arg_max_null(budget_amount, entry_id) AS budget
    FROM daily_budget WHERE budget_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, budget_date),
d AS (SELECT account_id, expense_date,
             sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
      FROM daily_expenses WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
      GROUP BY account_id, expense_date),
t AS (SELECT b.account_id, b.budget, coalesce(d.total, 0) AS spent
      FROM b LEFT JOIN d ON b.account_id = d.account_id AND b.budget_date = d.expense_date
      WHERE b.budget IS NOT NULL)
SELECT account_id, CAST(count(*) AS BIGINT) AS budget_days,
       CAST(count(*) FILTER (WHERE spent > budget) AS BIGINT) AS over_days,
       CAST(sum(budget) AS DECIMAL(18,2)) AS budgeted, CAST(sum(spent) AS DECIMAL(18,2)) AS spent,
       CAST(count(*) - count(*) FILTER (WHERE spent > budget) AS DOUBLE) / count(*) * 100 AS adherence_pct
FROM t GROUP BY account_id
