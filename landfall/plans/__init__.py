"""Job load configuration: time slices, feeds and web event columns."""
