SELECT * FROM months
