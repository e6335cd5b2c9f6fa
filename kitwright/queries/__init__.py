"""Every job and report, exposed as a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables as ``<name>.parquet``. Functions that persist data also take a
``store`` folder, which defaults to a new folder under the shared checkpoint folder.
"""
