-- Each saved daily budget (latest entry per date) against the spend on that date.
WITH b AS (
    SELECT account_id, budget_date, arg_max_null(budget_amount, entry_id) AS budget
    FROM daily_budget GROUP BY account_id, budget_date),
d AS (SELECT account_id, expense_date,
             sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
      FROM daily_expenses GROUP BY account_id, expense_date)
SELECT b.account_id, b.budget_date, CAST(b.budget AS DECIMAL(18,2)) AS budget,
       CAST(coalesce(d.total, 0) AS DECIMAL(18,2)) AS spent,
       CAST(b.budget - coalesce(d.total, 0) AS DECIMAL(18,2)) AS difference,
       coalesce(d.total, 0) > b.budget AS over_budget
FROM b LEFT JOIN d ON b.account_id = d.account_id AND b.budget_date = d.expense_date
