"""Named jobs over a folder of tables, and the gold loads."""
