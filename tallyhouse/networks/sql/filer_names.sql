-- The names that identify exactly one filer.
SELECT upper(trim(filername, ' ')) AS name, min(filerid) AS named
FROM filer
WHERE filerid IS NOT NULL AND name <> ''
GROUP BY ALL
HAVING count(DISTINCT filerid) = 1
