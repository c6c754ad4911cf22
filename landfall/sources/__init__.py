"""Sources of captured messages: an archive of capture files, or a table of their records."""
