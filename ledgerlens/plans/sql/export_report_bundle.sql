-- Row counts of the report bundle's datasets; Weekly_Analysis only when it has rows.
WITH tr AS (SELECT account_id, entry_id, expense_date, transport, food, data, other, description,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total,
       dayname(expense_date) AS day_name,
       CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(expense_date) AS INTEGER) AS week_number,
       CAST(month(expense_date) AS INTEGER) AS month,
       monthname(expense_date) AS month_name,
       isodow(expense_date) >= 6 AS is_weekend
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
ds AS (SELECT account_id, expense_date,
       CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DECIMAL(18,2)) AS total
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
GROUP BY account_id, expense_date),
cs AS (WITH c AS (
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
SELECT account_id, category, CAST(position AS INTEGER) AS position, CAST(amount AS DECIMAL(18,2)) AS amount FROM l),
wa AS (SELECT account_id, entry_id, expense_date, transport, food, data, other, description,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
  AND expense_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-05')
SELECT 'Transactions' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM tr
UNION ALL SELECT 'Daily_Summary', CAST(count(*) AS BIGINT) FROM ds
UNION ALL SELECT 'Category_Summary', CAST(count(*) AS BIGINT) FROM cs
UNION ALL SELECT 'Weekly_Analysis', CAST(count(*) AS BIGINT) FROM wa HAVING count(*) > 0
