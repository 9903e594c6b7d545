-- The first three distinct descriptions of each anomalous date, in saving order.
WITH rows_ AS (
    SELECT *, coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS row_total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
d AS (SELECT account_id, expense_date, sum(row_total) AS total FROM rows_ GROUP BY account_id, expense_date),
b AS (SELECT account_id, min(expense_date) AS lo, max(expense_date) AS hi FROM d GROUP BY account_id),
g AS (SELECT account_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS expense_date FROM b),
s AS (SELECT g.account_id, g.expense_date, coalesce(d.total, 0) AS total
      FROM g LEFT JOIN d ON g.account_id = d.account_id AND g.expense_date = d.expense_date),
st AS (SELECT *, avg(CAST(total AS DOUBLE)) OVER w AS mean, stddev_samp(CAST(total AS DOUBLE)) OVER w AS raw_sd
       FROM s WINDOW w AS (PARTITION BY account_id)),
z AS (SELECT account_id, expense_date, total, mean, CASE WHEN raw_sd > 0 THEN raw_sd ELSE 1.0 END AS sd,
             (CAST(total AS DOUBLE) - mean) / CASE WHEN raw_sd > 0 THEN raw_sd ELSE 1.0 END AS z FROM st),
fl AS (SELECT z.*, coalesce(a.sensitivity, 5) / 5.0 AS threshold,
              abs(z.z) > coalesce(a.sensitivity, 5) / 5.0 AS is_anomaly
       FROM z LEFT JOIN account_settings a ON z.account_id = a.account_id),
an AS (SELECT account_id, expense_date, total, round_even(z, 2) AS z_rounded FROM fl WHERE is_anomaly),
det AS (SELECT *, CASE WHEN abs(z_rounded) > 3 THEN 'High' WHEN abs(z_rounded) > 2 THEN 'Medium' ELSE 'Low' END AS severity,
               row_number() OVER (PARTITION BY account_id ORDER BY abs(z_rounded) DESC, expense_date) AS rank
        FROM an),
cat AS (
    SELECT r.account_id, r.expense_date, sum(coalesce(transport, 0)) AS transport, sum(coalesce(food, 0)) AS food,
           sum(coalesce(data, 0)) AS data, sum(coalesce(other, 0)) AS other, count(*) AS entries
    FROM rows_ r SEMI JOIN an ON r.account_id = an.account_id AND r.expense_date = an.expense_date
    GROUP BY r.account_id, r.expense_date),
catl AS (
    SELECT account_id, expense_date, 'transport' AS category, 1 AS pos, transport AS amount FROM cat
    UNION ALL SELECT account_id, expense_date, 'food', 2, food FROM cat
    UNION ALL SELECT account_id, expense_date, 'data', 3, data FROM cat
    UNION ALL SELECT account_id, expense_date, 'other', 4, other FROM cat),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id, expense_date ORDER BY amount DESC, pos) AS rn FROM catl),
top2 AS (
    SELECT a.account_id, a.expense_date, a.category AS first_category, CAST(a.amount AS DECIMAL(18,2)) AS first_amount,
           b.category AS second_category, CAST(b.amount AS DECIMAL(18,2)) AS second_amount
    FROM ranked a JOIN ranked b ON a.account_id = b.account_id AND a.expense_date = b.expense_date AND a.rn = 1 AND b.rn = 2),
lab AS (SELECT *, first_category || ': ₵' || CAST(first_amount AS VARCHAR) || ', ' || second_category || ': ₵'
                  || CAST(second_amount AS VARCHAR) AS label FROM top2),
descs AS (
    SELECT r.account_id, r.expense_date, r.description, min(r.entry_id) AS first_entry
    FROM rows_ r SEMI JOIN an ON r.account_id = an.account_id AND r.expense_date = an.expense_date
    WHERE r.description IS NOT NULL
    GROUP BY r.account_id, r.expense_date, r.description),
desc3 AS (
    SELECT account_id, expense_date, list(description ORDER BY first_entry) AS descriptions
    FROM (SELECT *, row_number() OVER (PARTITION BY account_id, expense_date ORDER BY first_entry) AS n FROM descs)
    WHERE n <= 3 GROUP BY account_id, expense_date)
SELECT account_id, expense_date, descriptions FROM desc3
