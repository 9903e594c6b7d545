-- Weekend spend over weekday spend, flagged above 1.5.
WITH s AS (
    SELECT account_id,
           coalesce(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0))
                    FILTER (WHERE isodow(expense_date) >= 6), 0) AS weekend_spend,
           sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0))
                    FILTER (WHERE isodow(expense_date) < 6) AS weekday_spend
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id),
r AS (SELECT *, CASE WHEN weekday_spend IS NULL THEN CAST(weekend_spend AS DOUBLE)
                     WHEN weekday_spend = 0 THEN 0.0
                     ELSE CAST(weekend_spend AS DOUBLE) / CAST(weekday_spend AS DOUBLE) END AS ratio FROM s)
SELECT account_id, CAST(weekend_spend AS DECIMAL(18,2)) AS weekend_spend, CAST(weekday_spend AS DECIMAL(18,2)) AS weekday_spend,
       ratio, ratio > 1.5 AS flagged,
       CASE WHEN ratio > 1.5 THEN 'Weekend spend is ' || printf('%.1f', ratio) || 'x weekday spend' END AS message
FROM r
