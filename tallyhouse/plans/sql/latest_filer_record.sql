SELECT year, filerid AS filer_id, row_id, filername AS filer_name, filertype AS filer_type, address1, address2, city,
       county, state, zipcode, office, party, district, phone
FROM filer
WHERE filerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY year, filerid ORDER BY row_id DESC) = 1
