-- Each saved weekly plan (latest entry per week_start) against spend in its seven days.
WITH p AS (
    SELECT account_id, week_start, arg_max_null(weekly_budget, entry_id) AS planned
    FROM weekly_budget GROUP BY account_id, week_start),
r AS (SELECT account_id, expense_date,
             coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
      FROM daily_expenses),
s AS (
    SELECT p.account_id, p.week_start, any_value(p.planned) AS planned, coalesce(sum(r.total), 0) AS spent
    FROM p LEFT JOIN r ON r.account_id = p.account_id AND r.expense_date BETWEEN p.week_start AND p.week_start + 6
    GROUP BY p.account_id, p.week_start)
SELECT account_id, week_start, CAST(planned AS DECIMAL(18,2)) AS planned, CAST(spent AS DECIMAL(18,2)) AS spent,
       CAST(planned - spent AS DECIMAL(18,2)) AS remaining,
       CASE WHEN planned > 0 THEN CAST(spent AS DOUBLE) / CAST(planned AS DOUBLE) * 100 END AS utilisation,
       spent > planned AS over_budget
FROM s
