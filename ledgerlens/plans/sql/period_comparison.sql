-- The range's spend against the 30 days before it, read from the whole ledger.
WITH r AS (
    SELECT account_id, expense_date,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses),
cur AS (SELECT account_id, sum(total) AS current_spend FROM r
        WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31' GROUP BY account_id),
prev AS (SELECT account_id, sum(total) AS previous_spend FROM r
         WHERE expense_date BETWEEN DATE '2024-11-01' AND DATE '2024-11-30' GROUP BY account_id)
SELECT cur.account_id, CAST(current_spend AS DECIMAL(18,2)) AS current_spend,
       DATE '2024-11-01' AS previous_start, DATE '2024-11-30' AS previous_end,
       CAST(coalesce(previous_spend, 0) AS DECIMAL(18,2)) AS previous_spend,
       CAST(current_spend - coalesce(previous_spend, 0) AS DECIMAL(18,2)) AS spend_change,
       CASE WHEN coalesce(previous_spend, 0) > 0
            THEN CAST(current_spend - previous_spend AS DOUBLE) / CAST(previous_spend AS DOUBLE) * 100
            ELSE 0.0 END AS spend_change_pct
FROM cur LEFT JOIN prev ON cur.account_id = prev.account_id
