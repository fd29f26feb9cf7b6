"""Named queries over a folder of tables, end-to-end jobs, job output tables and reference SQL."""
