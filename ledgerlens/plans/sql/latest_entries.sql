-- Each account's seven stored ledger rows with the largest entry ids.
SELECT account_id, CAST(position AS INTEGER) AS position, entry_id, expense_date, transport, food, data, other, description
FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY entry_id DESC) AS position FROM daily_expenses)
WHERE position <= 7
