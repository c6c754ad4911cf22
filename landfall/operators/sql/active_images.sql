-- The source-image rows that the active feeds make.
SELECT * FROM image_rows WHERE version = 'active'
