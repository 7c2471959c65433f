SELECT check_name, if(holds, 'PASS', 'FAIL') AS status, details FROM acceptance_checks
UNION ALL
SELECT 'OVERALL', if(bool_and(holds), 'PASS', 'FAIL'), count(*) FILTER (holds) || ' of 6 checks passed'
FROM acceptance_checks
