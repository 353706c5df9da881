"""Jobs: DataFrame-to-DataFrame functions, plus ``*_job(spark, data_dir)``
runners that open the job's tables from a data folder and run it."""
