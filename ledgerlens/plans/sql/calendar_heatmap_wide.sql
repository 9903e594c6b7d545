-- The heatmap as seven weekday rows with one column per ISO week number.
WITH r AS (
    SELECT account_id, CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week,
           CAST(weekofyear(expense_date) AS INTEGER) AS week_number,
           coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS total
    FROM daily_expenses
    WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'),
cells AS (SELECT account_id, day_of_week, week_number, sum(total) AS total FROM r GROUP BY ALL),
weeks AS (SELECT DISTINCT account_id, week_number FROM r),
dows AS (SELECT DISTINCT account_id, day_of_week FROM r),
grid AS (SELECT account_id, week_number, unnest(range(0, 7)) AS day_of_week FROM weeks),
hm AS (
    SELECT g.account_id, CAST(g.day_of_week AS INTEGER) AS day_of_week,
           ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][g.day_of_week + 1] AS day_name,
           g.week_number,
           CASE WHEN dw.day_of_week IS NOT NULL THEN CAST(coalesce(c.total, 0) AS DECIMAL(18,2)) END AS total
    FROM grid g
    LEFT JOIN cells c ON c.account_id = g.account_id AND c.day_of_week = g.day_of_week AND c.week_number = g.week_number
    LEFT JOIN dows dw ON dw.account_id = g.account_id AND dw.day_of_week = g.day_of_week)
SELECT account_id, day_of_week, day_name,
       CAST(max(total) FILTER (WHERE week_number = 1) AS DECIMAL(18,2)) AS week_01,
       CAST(max(total) FILTER (WHERE week_number = 2) AS DECIMAL(18,2)) AS week_02,
       CAST(max(total) FILTER (WHERE week_number = 3) AS DECIMAL(18,2)) AS week_03,
       CAST(max(total) FILTER (WHERE week_number = 4) AS DECIMAL(18,2)) AS week_04,
       CAST(max(total) FILTER (WHERE week_number = 5) AS DECIMAL(18,2)) AS week_05,
       CAST(max(total) FILTER (WHERE week_number = 6) AS DECIMAL(18,2)) AS week_06,
       CAST(max(total) FILTER (WHERE week_number = 7) AS DECIMAL(18,2)) AS week_07,
       CAST(max(total) FILTER (WHERE week_number = 8) AS DECIMAL(18,2)) AS week_08,
       CAST(max(total) FILTER (WHERE week_number = 9) AS DECIMAL(18,2)) AS week_09,
       CAST(max(total) FILTER (WHERE week_number = 10) AS DECIMAL(18,2)) AS week_10,
       CAST(max(total) FILTER (WHERE week_number = 11) AS DECIMAL(18,2)) AS week_11,
       CAST(max(total) FILTER (WHERE week_number = 12) AS DECIMAL(18,2)) AS week_12,
       CAST(max(total) FILTER (WHERE week_number = 13) AS DECIMAL(18,2)) AS week_13,
       CAST(max(total) FILTER (WHERE week_number = 14) AS DECIMAL(18,2)) AS week_14,
       CAST(max(total) FILTER (WHERE week_number = 15) AS DECIMAL(18,2)) AS week_15,
       CAST(max(total) FILTER (WHERE week_number = 16) AS DECIMAL(18,2)) AS week_16,
       CAST(max(total) FILTER (WHERE week_number = 17) AS DECIMAL(18,2)) AS week_17,
       CAST(max(total) FILTER (WHERE week_number = 18) AS DECIMAL(18,2)) AS week_18,
       CAST(max(total) FILTER (WHERE week_number = 19) AS DECIMAL(18,2)) AS week_19,
       CAST(max(total) FILTER (WHERE week_number = 20) AS DECIMAL(18,2)) AS week_20,
       CAST(max(total) FILTER (WHERE week_number = 21) AS DECIMAL(18,2)) AS week_21,
       CAST(max(total) FILTER (WHERE week_number = 22) AS DECIMAL(18,2)) AS week_22,
       CAST(max(total) FILTER (WHERE week_number = 23) AS DECIMAL(18,2)) AS week_23,
       CAST(max(total) FILTER (WHERE week_number = 24) AS DECIMAL(18,2)) AS week_24,
       CAST(max(total) FILTER (WHERE week_number = 25) AS DECIMAL(18,2)) AS week_25,
       CAST(max(total) FILTER (WHERE week_number = 26) AS DECIMAL(18,2)) AS week_26,
       CAST(max(total) FILTER (WHERE week_number = 27) AS DECIMAL(18,2)) AS week_27,
       CAST(max(total) FILTER (WHERE week_number = 28) AS DECIMAL(18,2)) AS week_28,
       CAST(max(total) FILTER (WHERE week_number = 29) AS DECIMAL(18,2)) AS week_29,
       CAST(max(total) FILTER (WHERE week_number = 30) AS DECIMAL(18,2)) AS week_30,
       CAST(max(total) FILTER (WHERE week_number = 31) AS DECIMAL(18,2)) AS week_31,
       CAST(max(total) FILTER (WHERE week_number = 32) AS DECIMAL(18,2)) AS week_32,
       CAST(max(total) FILTER (WHERE week_number = 33) AS DECIMAL(18,2)) AS week_33,
       CAST(max(total) FILTER (WHERE week_number = 34) AS DECIMAL(18,2)) AS week_34,
       CAST(max(total) FILTER (WHERE week_number = 35) AS DECIMAL(18,2)) AS week_35,
       CAST(max(total) FILTER (WHERE week_number = 36) AS DECIMAL(18,2)) AS week_36,
       CAST(max(total) FILTER (WHERE week_number = 37) AS DECIMAL(18,2)) AS week_37,
       CAST(max(total) FILTER (WHERE week_number = 38) AS DECIMAL(18,2)) AS week_38,
       CAST(max(total) FILTER (WHERE week_number = 39) AS DECIMAL(18,2)) AS week_39,
       CAST(max(total) FILTER (WHERE week_number = 40) AS DECIMAL(18,2)) AS week_40,
       CAST(max(total) FILTER (WHERE week_number = 41) AS DECIMAL(18,2)) AS week_41,
       CAST(max(total) FILTER (WHERE week_number = 42) AS DECIMAL(18,2)) AS week_42,
       CAST(max(total) FILTER (WHERE week_number = 43) AS DECIMAL(18,2)) AS week_43,
       CAST(max(total) FILTER (WHERE week_number = 44) AS DECIMAL(18,2)) AS week_44,
       CAST(max(total) FILTER (WHERE week_number = 45) AS DECIMAL(18,2)) AS week_45,
       CAST(max(total) FILTER (WHERE week_number = 46) AS DECIMAL(18,2)) AS week_46,
       CAST(max(total) FILTER (WHERE week_number = 47) AS DECIMAL(18,2)) AS week_47,
       CAST(max(total) FILTER (WHERE week_number = 48) AS DECIMAL(18,2)) AS week_48,
       CAST(max(total) FILTER (WHERE week_number = 49) AS DECIMAL(18,2)) AS week_49,
       CAST(max(total) FILTER (WHERE week_number = 50) AS DECIMAL(18,2)) AS week_50,
       CAST(max(total) FILTER (WHERE week_number = 51) AS DECIMAL(18,2)) AS week_51,
       CAST(max(total) FILTER (WHERE week_number = 52) AS DECIMAL(18,2)) AS week_52,
       CAST(max(total) FILTER (WHERE week_number = 53) AS DECIMAL(18,2)) AS week_53
FROM hm GROUP BY account_id, day_of_week, day_name
