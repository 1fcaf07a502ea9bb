SELECT * FROM uploaded_records
