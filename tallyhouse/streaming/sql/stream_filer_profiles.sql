SELECT * FROM ${plans.latest_filer_record}
