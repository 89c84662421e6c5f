SELECT year, period, unnest(string_split(missing_types, ',')) AS filing_type
FROM ${plans.period_inventory}
WHERE NOT complete
