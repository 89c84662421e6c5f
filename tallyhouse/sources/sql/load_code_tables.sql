WITH lists AS (
    SELECT list_name, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS records FROM code_lists
), records AS (
    SELECT list_name, generate_subscripts(records, 1)::INT AS position, unnest(records) AS record FROM lists
), coded AS (
    SELECT list_name, position,
           json_extract_string(record, [k FOR k IN json_keys(record) IF suffix(k, '_code')][1]) AS code,
           json_extract_string(record, [k FOR k IN json_keys(record) IF suffix(k, '_name')][1]) AS name,
           record ->> 'report_cycle_group' AS cycle_group, record ->> 'schedule' AS schedule,
           record ->> 'part' AS section_part
    FROM records
)
SELECT *, coalesce(cycle_group IN ('PRIMARY', 'ELECTION', 'ANNUAL'), false) AS regular_cycle,
       count(code) OVER (PARTITION BY list_name, code) > 1 AS repeated
FROM coded
