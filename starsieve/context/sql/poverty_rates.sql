-- The departments and yearly rates in each portal's chart.
-- uses: context/portal_charts
SELECT
    page_id, item_no::INTEGER AS item_no, chart_url, departamento,
    TRY_CAST(split(regexp_extract(script, '(?s)label: ''2023''.*?data: \[(.*?)\]', 1), ',')[item_no]
        AS DOUBLE) AS pobreza_2023,
    TRY_CAST(split(regexp_extract(script, '(?s)label: ''2024''.*?data: \[(.*?)\]', 1), ',')[item_no]
        AS DOUBLE) AS pobreza_2024
FROM (
    SELECT *, generate_subscripts(names, 1) AS item_no, unnest(names) AS departamento
    FROM portal_charts
)
