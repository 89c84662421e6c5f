SELECT filerid, 'ids.uuid_hex' AS field, form.ids.uuid_hex AS value, 'uuid_hex' AS rule
FROM registrations
WHERE NOT regexp_full_match(
    replace(trim(replace(replace(form.ids.uuid_hex, 'urn:', ''), 'uuid:', ''), '{}'), '-', ''), '[0-9a-fA-F]{32}')
UNION ALL
SELECT filerid, 'ids.uuid_int', form.ids.uuid_int, 'uuid_int'
FROM registrations
WHERE form.ids.uuid_int IS NOT NULL
  AND (NOT regexp_full_match(form.ids.uuid_int, '[0-9]+') OR try_cast(form.ids.uuid_int AS UHUGEINT) IS NULL)
