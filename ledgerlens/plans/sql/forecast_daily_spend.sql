-- Weighted mean spend of the same weekday in the year to 2024-12-31, for each of the 30 days after it.
WITH d AS (
    SELECT account_id, expense_date, CAST(sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS DOUBLE) AS total
    FROM daily_expenses WHERE expense_date BETWEEN DATE '2024-12-31' - 363 AND DATE '2024-12-31' GROUP BY ALL),
weeks AS (SELECT account_id, unnest(generate_series(0, (DATE '2024-12-31' - min(expense_date)) // 7)) AS week FROM d GROUP BY account_id),
days AS (SELECT account_id, week, h, DATE '2024-12-31' + CAST(h - 7 * (week + 1) AS INTEGER) AS day
         FROM weeks, (SELECT unnest(generate_series(1, 7)) AS h)),
m AS (
    SELECT days.account_id, h, sum(pow(0.5, week / 8.0) * coalesce(total, 0)) / sum(pow(0.5, week / 8.0)) AS mean,
           sum(pow(0.5, week / 8.0) * coalesce(total, 0) * coalesce(total, 0)) / sum(pow(0.5, week / 8.0)) AS square
    FROM days LEFT JOIN d ON days.account_id = d.account_id AND days.day = d.expense_date GROUP BY ALL),
f AS (SELECT *, 1.2816 * sqrt(greatest(square - mean * mean, 0)) AS spread FROM m)
SELECT account_id, DATE '2024-12-31' + CAST(ahead AS INTEGER) AS forecast_date, mean AS expected, greatest(mean - spread, 0) AS low,
       mean + spread AS high
FROM f, (SELECT unnest(generate_series(1, 30)) AS ahead) WHERE (ahead - 1) % 7 + 1 = h
