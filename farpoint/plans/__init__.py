"""Jobs over the measurement tables, each a function of (spark, data_dir).

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``.  Every
job returns a DataFrame; jobs that keep side tables (quarantine, dictionaries,
models, sweep scores) write them under a fresh run folder in the session's
shared checkpoint folder.
"""
