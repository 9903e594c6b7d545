-- Days per twentieth of each account's daily-total span, computed in whole cents.
WITH d AS (
    SELECT account_id, expense_date,
           sum(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0)) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
    GROUP BY account_id, expense_date),
m AS (SELECT *, min(total) OVER (PARTITION BY account_id) AS lo, max(total) OVER (PARTITION BY account_id) AS hi FROM d),
b AS (SELECT account_id, lo, hi,
             CASE WHEN hi = lo THEN 0
                  ELSE least(CAST(((CAST(total * 100 AS BIGINT) - CAST(lo * 100 AS BIGINT)) * 20) // (CAST(hi * 100 AS BIGINT) - CAST(lo * 100 AS BIGINT)) AS BIGINT), 19) END AS bin
      FROM m)
SELECT account_id, CAST(bin AS INTEGER) AS bin,
       CAST(CAST(lo AS DECIMAL(38,4)) + CAST(bin AS DECIMAL(38,4)) * CAST(hi - lo AS DECIMAL(38,4)) / 20 AS DOUBLE) AS bin_start,
       CAST(CAST(lo AS DECIMAL(38,4)) + CAST(bin + 1 AS DECIMAL(38,4)) * CAST(hi - lo AS DECIMAL(38,4)) / 20 AS DOUBLE) AS bin_end,
       CAST(count(*) AS BIGINT) AS days
FROM b GROUP BY account_id, bin, lo, hi
