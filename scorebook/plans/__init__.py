"""End-to-end jobs. Each takes a session and the folder holding the input tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that write put their
output under the session's shared folder (see ``scorebook.session.job_dir``).
"""
