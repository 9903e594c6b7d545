-- Submission categories as money; blank means 0, other text null.
WITH t AS (
    SELECT *,
           regexp_replace(expense_date, '^\s+|\s+$', '', 'g') AS d_txt,
           regexp_replace(transport, '^\s+|\s+$', '', 'g') AS t_txt,
           regexp_replace(food, '^\s+|\s+$', '', 'g') AS f_txt,
           regexp_replace(data, '^\s+|\s+$', '', 'g') AS a_txt,
           regexp_replace(other, '^\s+|\s+$', '', 'g') AS o_txt
    FROM expense_submissions),
p AS (
    SELECT submission_id, account_id, entry_id, expense_date AS date_text,
           CASE WHEN regexp_matches(d_txt, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND NOT starts_with(d_txt, '0000') THEN CAST(try_strptime(d_txt, '%Y-%m-%d') AS DATE) END AS expense_date,
           CASE WHEN transport IS NULL OR t_txt = '' THEN 0 WHEN regexp_matches(t_txt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(t_txt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS transport,
           CASE WHEN food IS NULL OR f_txt = '' THEN 0 WHEN regexp_matches(f_txt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(f_txt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS food,
           CASE WHEN data IS NULL OR a_txt = '' THEN 0 WHEN regexp_matches(a_txt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(a_txt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS data,
           CASE WHEN other IS NULL OR o_txt = '' THEN 0 WHEN regexp_matches(o_txt, '^-?[0-9]+(\.[0-9]+)?$') THEN CAST(round(CAST(o_txt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS other,
           CASE WHEN regexp_replace(description, '^\s+|\s+$', '', 'g') <> '' THEN description END AS description,
           note
    FROM t),
v AS (
    SELECT *,
           CASE WHEN expense_date IS NULL THEN 'bad_date'
                WHEN transport IS NULL OR food IS NULL OR data IS NULL OR other IS NULL THEN 'bad_amount'
                WHEN transport < 0 OR food < 0 OR data < 0 OR other < 0 THEN 'negative_amount' END AS reject_reason
    FROM p)
SELECT submission_id, transport, food, data, other, note FROM v
