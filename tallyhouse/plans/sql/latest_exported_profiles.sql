SELECT year, filerid AS filer_id, f[7] AS filer_name, f[6] AS filer_type, f[11] AS address1, f[12] AS address2,
       f[13] AS city, f[16] AS county, f[14] AS state, f[15] AS zipcode, f[8] AS office, f[10] AS party,
       f[9] AS district, f[17] AS phone
FROM ${sources.export_records}
WHERE filing_type = 'filer' AND filerid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY year, filerid
    ORDER BY if(regexp_full_match(period, '[0-9]{1,9}'), try_cast(period AS INT), -1) DESC, period DESC,
             file_path DESC, record_no DESC
) = 1
