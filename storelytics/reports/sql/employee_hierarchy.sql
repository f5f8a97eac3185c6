WITH RECURSIVE lines(employee_id, status, managers) AS (
    SELECT employee_id, if(reports_to IS NULL, 'rooted', 'broken'), []::BIGINT[]
    FROM employee
    WHERE reports_to IS NULL OR reports_to NOT IN (SELECT employee_id FROM employee)
    UNION ALL
    SELECT employee.employee_id, status, list_append(managers, reports_to)
    FROM lines JOIN employee ON reports_to = lines.employee_id
), staff AS (
    SELECT employee_id, count(*) AS below
    FROM (SELECT unnest(managers) AS employee_id FROM lines) GROUP BY ALL
)
SELECT employee_id, coalesce(lines.status, 'loop') AS status,
       if(lines.status = 'rooted', coalesce(managers[1], employee_id), NULL) AS root_id,
       if(lines.status = 'rooted', len(managers)::INT, NULL) AS depth,
       if(lines.status = 'rooted', coalesce(below, 0), NULL) AS staff_below
FROM employee LEFT JOIN lines USING (employee_id) LEFT JOIN staff USING (employee_id)
