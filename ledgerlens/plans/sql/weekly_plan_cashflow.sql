-- Each saved weekly plan (latest entry per week_start) with money on hand plus expected
-- income, less the spend in its seven days.
WITH p AS (
    SELECT account_id, week_start,
           arg_max_null(money_available, entry_id) AS money_available,
           arg_max_null(weekly_budget, entry_id) AS planned,
           arg_max_null(expected_income, entry_id) AS expected_income
    FROM weekly_budget GROUP BY account_id, week_start),
r AS (SELECT account_id, expense_date,
             coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
      FROM daily_expenses),
s AS (
    SELECT p.account_id, p.week_start, any_value(p.money_available) AS money_available,
           any_value(p.expected_income) AS expected_income, any_value(p.planned) AS planned,
           coalesce(sum(r.total), 0) AS spent
    FROM p LEFT JOIN r ON r.account_id = p.account_id AND r.expense_date BETWEEN p.week_start AND p.week_start + 6
    GROUP BY p.account_id, p.week_start)
SELECT account_id, week_start, CAST(money_available AS DECIMAL(18,2)) AS money_available,
       CAST(expected_income AS DECIMAL(18,2)) AS expected_income, CAST(planned AS DECIMAL(18,2)) AS planned,
       CAST(spent AS DECIMAL(18,2)) AS spent,
       CAST(money_available + expected_income - spent AS DECIMAL(18,2)) AS projected_balance,
       money_available >= planned AS funded,
       money_available + expected_income - spent < 0 AS short
FROM s
