SELECT * FROM measured WHERE report_id IS NULL
