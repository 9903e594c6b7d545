-- Calendar columns of every stored row.
SELECT account_id, entry_id, expense_date,
       dayname(expense_date) AS day_name,
       CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(expense_date) AS INTEGER) AS week_number,
       CAST(month(expense_date) AS INTEGER) AS month,
       monthname(expense_date) AS month_name,
       isodow(expense_date) >= 6 AS is_weekend,
       CAST(year(expense_date) AS INTEGER) AS year,
       CAST(day(expense_date) AS INTEGER) AS day
FROM daily_expenses
