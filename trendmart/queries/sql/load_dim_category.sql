SELECT * FROM categories_after
