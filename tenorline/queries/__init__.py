"""Entry points for all jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables defined in ``tenorline.sources.schemas``. Functions that write
output also accept ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Calling again with the same ``out_dir`` resumes or reruns the job there.
"""
