"""End-to-end jobs (path to path) and the named queries over a folder of tables."""
