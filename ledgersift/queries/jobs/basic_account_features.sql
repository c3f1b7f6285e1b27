SELECT * FROM basic
