"""Jobs and named queries.

Each query function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame without collecting it. Jobs that
write take explicit input and output locations.
"""
