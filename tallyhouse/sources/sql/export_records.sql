-- The records of the accepted export files, with the sum of their money fields.
SELECT *, f[1] AS filerid, list_sum(money::DECIMAL(18, 2)[]) AS amount
FROM ${sources.export_fields} JOIN ${sources.export_verdicts} USING (file_path)
WHERE reason IS NULL
