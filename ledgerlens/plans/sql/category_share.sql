-- Each category's percentage of the account's spend.
WITH c AS (
    SELECT account_id, sum(coalesce(transport, 0)) AS transport, sum(coalesce(food, 0)) AS food,
           sum(coalesce(data, 0)) AS data, sum(coalesce(other, 0)) AS other
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id),
l AS (
    SELECT account_id, 'transport' AS category, 1 AS position, transport AS amount, transport + food + data + other AS total FROM c
    UNION ALL SELECT account_id, 'food', 2, food, transport + food + data + other FROM c
    UNION ALL SELECT account_id, 'data', 3, data, transport + food + data + other FROM c
    UNION ALL SELECT account_id, 'other', 4, other, transport + food + data + other FROM c)
SELECT account_id, category, CAST(amount AS DECIMAL(18,2)) AS amount,
       CASE WHEN total <> 0 THEN CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100 END AS share,
       CASE WHEN total <> 0 THEN round_even(CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100, 1) END AS share_rounded
FROM l
