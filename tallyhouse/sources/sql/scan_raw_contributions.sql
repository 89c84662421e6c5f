SELECT file_path, record_no, year, period, filerid, f[2] AS eyear, f[3] AS cycle, f[4] AS section,
       f[5] AS contributor, f[6] AS address1, f[7] AS address2, f[8] AS city, f[9] AS state, f[10] AS zipcode,
       f[11] AS occupation, f[12] AS ename, f[13] AS eaddress1, f[14] AS eaddress2, f[15] AS ecity,
       f[16] AS estate, f[17] AS ezipcode,
       f[18] AS contdate1, try_cast(f[19] AS DECIMAL(18, 2)) AS contamt1,
       f[20] AS contdate2, try_cast(f[21] AS DECIMAL(18, 2)) AS contamt2,
       f[22] AS contdate3, try_cast(f[23] AS DECIMAL(18, 2)) AS contamt3, f[24] AS contdesc
FROM ${sources.export_records}
WHERE filing_type = 'contrib'
