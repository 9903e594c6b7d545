-- Per account: stored rows, distinct entries, copied rows, entries that repeat another
-- entry's date, amounts and description, rows with a blank amount and all-zero rows.
WITH e AS (
    SELECT account_id, count(*) AS rows, count(DISTINCT entry_id) AS entries,
           count(*) FILTER (WHERE transport IS NULL OR food IS NULL OR data IS NULL OR other IS NULL) AS blank_amount_rows,
           count(*) FILTER (WHERE coalesce(transport, 0) = 0 AND coalesce(food, 0) = 0
                            AND coalesce(data, 0) = 0 AND coalesce(other, 0) = 0) AS zero_rows
    FROM daily_expenses GROUP BY account_id),
c AS (
    SELECT account_id, count(DISTINCT entry_id) - 1 AS extra
    FROM daily_expenses
    GROUP BY account_id, expense_date, transport, food, data, other, description)
SELECT e.account_id, CAST(rows AS BIGINT) AS rows, CAST(entries AS BIGINT) AS entries,
       CAST(rows - entries AS BIGINT) AS repeated_rows,
       CAST((SELECT sum(extra) FROM c WHERE c.account_id = e.account_id) AS BIGINT) AS double_saved,
       CAST(blank_amount_rows AS BIGINT) AS blank_amount_rows, CAST(zero_rows AS BIGINT) AS zero_rows
FROM e
