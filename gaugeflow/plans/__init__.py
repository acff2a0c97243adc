"""Jobs: complete plans over a data folder, one function per report or pipeline.

Every job takes ``(spark, data_dir, **parameters)``, reads the tables it
needs from ``data_dir`` (one ``<name>.parquet`` per table) and returns a
DataFrame; jobs that also write (store, quarantine, results tables) take an
output folder parameter.
"""
