SELECT * FROM codes
