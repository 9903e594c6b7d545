-- Range rows with their total and calendar columns.
SELECT account_id, entry_id, expense_date, transport, food, data, other, description,
       CAST(coalesce(transport, 0) + coalesce(food, 0) + coalesce(data, 0) + coalesce(other, 0) AS DECIMAL(18,2)) AS total,
       dayname(expense_date) AS day_name,
       CAST(isodow(expense_date) - 1 AS INTEGER) AS day_of_week,
       CAST(weekofyear(expense_date) AS INTEGER) AS week_number,
       CAST(month(expense_date) AS INTEGER) AS month,
       monthname(expense_date) AS month_name,
       isodow(expense_date) >= 6 AS is_weekend
FROM daily_expenses
WHERE expense_date BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'
