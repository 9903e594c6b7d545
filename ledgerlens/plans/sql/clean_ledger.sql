-- Every entry once, with its copies and the first issue that keeps it out of the clean ledger.
WITH e AS (
    SELECT account_id, entry_id, expense_date, transport, food, data, other, description, count(*) AS copies
    FROM daily_expenses GROUP BY ALL),
f AS (SELECT *, min(entry_id) OVER (PARTITION BY account_id, expense_date, coalesce(transport, 0), coalesce(food, 0),
                                                 coalesce(data, 0), coalesce(other, 0), description) AS first_id FROM e),
i AS (SELECT *, CASE WHEN expense_date NOT BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' THEN 'bad_date'
                     WHEN first_id < entry_id THEN 'repeat' END AS issue FROM f)
SELECT account_id, entry_id, expense_date, transport, food, data, other, description, copies, issue,
       CASE WHEN issue = 'repeat' THEN first_id END AS repeat_of FROM i
