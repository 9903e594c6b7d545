-- Submissions that the forms' rules reject, read again with more notations of dates and amounts.
WITH t AS (
    SELECT *, regexp_replace(expense_date, '^\s+|\s+$', '', 'g') AS day_txt,
           regexp_replace(transport, '^\s+|\s+$', '', 'g') AS t_txt,
           regexp_replace(food, '^\s+|\s+$', '', 'g') AS f_txt,
           regexp_replace(data, '^\s+|\s+$', '', 'g') AS d_txt,
           regexp_replace(other, '^\s+|\s+$', '', 'g') AS o_txt
    FROM expense_submissions),
f AS (
    SELECT *, CASE WHEN day_txt IS NULL OR NOT regexp_matches(day_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') OR starts_with(day_txt, '0000')
                        OR try_strptime(day_txt, '%Y-%m-%d') IS NULL THEN 'bad_date'
                   WHEN NOT ((transport IS NULL OR t_txt = '' OR regexp_matches(t_txt, '^-?[0-9]+(\.[0-9]+)?$')) AND (food IS NULL OR f_txt = '' OR regexp_matches(f_txt, '^-?[0-9]+(\.[0-9]+)?$')) AND (data IS NULL OR d_txt = '' OR regexp_matches(d_txt, '^-?[0-9]+(\.[0-9]+)?$')) AND (other IS NULL OR o_txt = '' OR regexp_matches(o_txt, '^-?[0-9]+(\.[0-9]+)?$'))) THEN 'bad_amount'
                   WHEN try_cast(t_txt AS DECIMAL(38,10)) <= -0.005 OR try_cast(f_txt AS DECIMAL(38,10)) <= -0.005 OR try_cast(d_txt AS DECIMAL(38,10)) <= -0.005 OR try_cast(o_txt AS DECIMAL(38,10)) <= -0.005 THEN 'negative_amount' END AS first_reason,
           regexp_replace(day_txt, 'T[0-9]{2}:[0-9]{2}:[0-9]{2}$', '') AS day_only
    FROM t),
p AS (
    SELECT submission_id, account_id, entry_id, first_reason, note,
           CAST(CASE WHEN starts_with(day_only, '0000') OR ends_with(day_only, '/0000') THEN NULL
                     WHEN regexp_matches(day_only, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN try_strptime(day_only, '%Y-%m-%d')
                     WHEN regexp_matches(day_only, '^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$') THEN try_strptime(day_only, '%Y/%m/%d')
                     WHEN regexp_matches(day_only, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(day_only, '%d/%m/%Y') END AS DATE) AS expense_date,
           CASE WHEN transport IS NULL OR t_txt = '' THEN 0 WHEN regexp_matches(t_txt, '^-?₵?[0-9]+([.][0-9]+|,[0-9]{1,2})?$') THEN CAST(round(CAST(replace(replace(t_txt, '₵', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS transport,
           CASE WHEN food IS NULL OR f_txt = '' THEN 0 WHEN regexp_matches(f_txt, '^-?₵?[0-9]+([.][0-9]+|,[0-9]{1,2})?$') THEN CAST(round(CAST(replace(replace(f_txt, '₵', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS food,
           CASE WHEN data IS NULL OR d_txt = '' THEN 0 WHEN regexp_matches(d_txt, '^-?₵?[0-9]+([.][0-9]+|,[0-9]{1,2})?$') THEN CAST(round(CAST(replace(replace(d_txt, '₵', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS data,
           CASE WHEN other IS NULL OR o_txt = '' THEN 0 WHEN regexp_matches(o_txt, '^-?₵?[0-9]+([.][0-9]+|,[0-9]{1,2})?$') THEN CAST(round(CAST(replace(replace(o_txt, '₵', ''), ',', '.') AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS other,
           CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') <> '' THEN description END AS description
    FROM f WHERE first_reason IS NOT NULL)
SELECT submission_id, account_id, entry_id, expense_date, transport, food, data, other, description, note, first_reason,
       CASE WHEN expense_date IS NULL THEN 'bad_date'
            WHEN transport IS NULL OR food IS NULL OR data IS NULL OR other IS NULL THEN 'bad_amount'
            WHEN transport < 0 OR food < 0 OR data < 0 OR other < 0 THEN 'negative_amount' END AS reject_reason
FROM p
