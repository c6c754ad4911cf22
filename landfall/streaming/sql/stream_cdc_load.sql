-- All targets at the end of the stream.
SELECT image.* FROM images_since_reload
