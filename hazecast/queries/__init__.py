"""Built-in queries over a folder of input tables. Each takes ``(spark, data_dir)``.

Queries that write data also take ``output``, a folder on shared storage. If it is omitted, they
write to a scratch folder that exists for the lifetime of the application.
"""

from datetime import date

# Default reference date for selecting the training months.
AS_OF = date(2025, 1, 15)

# Name of the stored model that serves forecast requests.
SERVING_MODEL = "lstm_current"
