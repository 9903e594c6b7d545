-- The top category when it holds more than 40% of a positive spend.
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
    UNION ALL SELECT account_id, 'other', 4, other, transport + food + data + other FROM c),
t AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY amount DESC, position) AS rn FROM l WHERE total > 0),
top AS (SELECT account_id, category, amount, CAST(amount AS DOUBLE) / CAST(total AS DOUBLE) * 100 AS share FROM t WHERE rn = 1)
SELECT account_id, category, CAST(amount AS DECIMAL(18,2)) AS amount, share,
       upper(substr(category, 1, 1)) || substr(category, 2) || ' is ' || printf('%.0f', share) || '% of spending' AS message,
       'Set a budget for ' || category AS suggestion
FROM top WHERE share > 40
