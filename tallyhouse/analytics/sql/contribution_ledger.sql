SELECT row_id, slot, year, period, filerid, section,
       CASE WHEN section IN ('IA', 'IB', 'IC', 'ID') THEN 'cash'
            WHEN section IN ('IIF', 'IIG') THEN 'in_kind' ELSE 'unknown' END AS kind,
       donor, if(regexp_full_match(zip, '\d{5}'), zip, NULL) AS zip5, given_on, amount
FROM ${sources.contribution_slots}
WHERE amount <> 0
