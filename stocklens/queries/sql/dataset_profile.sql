SELECT * FROM profile
