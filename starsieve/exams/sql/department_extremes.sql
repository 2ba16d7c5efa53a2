-- The ten highest and the ten lowest department rates.
-- uses: exams/department_rates
SELECT
    list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY sign * rate_per_1000, departamento)::INTEGER
        AS rank_no,
    departamento, idh, pobreza, rate_per_1000
FROM (SELECT *, unnest(['top', 'bottom']) AS list_name, unnest([-1, 1]) AS sign FROM department_rates)
WHERE rate_per_1000 IS NOT NULL
QUALIFY rank_no <= 10
