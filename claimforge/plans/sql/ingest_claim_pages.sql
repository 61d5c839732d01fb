SELECT * FROM landed_records
