"""Payment-network jobs, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding one Parquet file per table
(``transfers.parquet``, ``accounts.parquet``, ...). Each job returns a lazy
DataFrame; jobs that publish tables also write them below the session's
checkpoint folder or a target path given by the caller.
"""
