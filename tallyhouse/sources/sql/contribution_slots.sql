-- One row per stated amount of a contribution row.
SELECT * EXCLUDE (amount, slot_amount), slot_amount AS amount,
       CASE WHEN regexp_full_match(typed_date, '(19|20)[0-9]{6}')
            THEN try_strptime(typed_date, '%Y%m%d')::DATE END AS given_on
FROM (
    SELECT *, unnest([1, 2, 3]) AS slot, unnest([contdate1, contdate2, contdate3]) AS typed_date,
           unnest([contamt1, contamt2, contamt3]) AS slot_amount
    FROM ${sources.contribution_rows}
)
WHERE slot_amount IS NOT NULL
