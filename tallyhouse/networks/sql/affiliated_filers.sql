WITH RECURSIVE keys AS (
    SELECT filerid, [regexp_replace(phone, '\D', '', 'g')] AS key FROM filer WHERE length(key[1]) = 10
    UNION SELECT filerid, [upper(trim(address1, ' ')), zipcode[:5]] FROM filer WHERE trim(address1, ' ') <> '' AND zipcode <> ''
), links AS (
    SELECT DISTINCT a.filerid AS one, b.filerid AS another FROM keys a JOIN keys b USING (key) WHERE a.filerid <> b.filerid
), reach(filerid, reached) AS (
    SELECT filerid, filerid FROM filer WHERE filerid IS NOT NULL
    UNION
    SELECT filerid, another FROM reach JOIN links ON one = reached
)
SELECT filerid, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY filerid
