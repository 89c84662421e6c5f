WITH unknown AS (
    SELECT filerid, count(*) AS records, sum(amount)::DECIMAL(28, 2) AS amount
    FROM ${sources.stored_rows} ANTI JOIN filer USING (filerid)
    WHERE filerid IS NOT NULL
    GROUP BY ALL
)
SELECT filerid,
       (SELECT if(count(DISTINCT f.filerid) = 1, min(f.filerid), NULL) FROM filer f
        WHERE ltrim(upper(trim(f.filerid, ' ')), '0') = nullif(ltrim(upper(trim(u.filerid, ' ')), '0'), ''))
           AS meant_filerid,
       records, amount
FROM unknown u
