SELECT employee_id, name, reports_to FROM employee WHERE reports_to IS NULL
