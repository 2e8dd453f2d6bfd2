SELECT * FROM served_after_run
