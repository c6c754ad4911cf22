"""The CDC job that loads source-image tables, plus reports on the change stream."""
