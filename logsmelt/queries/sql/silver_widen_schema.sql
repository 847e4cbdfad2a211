SELECT * FROM ({{wide_records}})
