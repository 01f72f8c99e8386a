"""Entry points that take (spark, folder) and run each job or analysis with default parameters.

``folder`` holds the input tables under their standard names, such as ``raw_postings.parquet``.
Each function returns its result as a DataFrame. Any files a job writes go into a new subfolder
of the session's shared folder; to choose the output path, call the job in ``plans`` instead.
"""
