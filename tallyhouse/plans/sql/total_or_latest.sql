SELECT year, filer_id, heading, measure, most_recent_cycle, origin, amount, if(amount IS NULL, value, NULL) AS note
FROM ${plans.flattened_matrices}
