"""Ready-made queries. Each takes a session and a folder of tables, and returns a DataFrame.

A query that runs a whole job lets it write to a fresh scratch folder and returns what was written.
To keep a job's output, call it from :mod:`tenderspark.jobs` with a folder of your own.
"""

from datetime import datetime

# The time at which the ready-made queries take their jobs to run, so that their results can be reproduced.
RUN_TIME = datetime(2024, 6, 1)
# The time of the first run, for the jobs that they run repeatedly.
EARLIER_RUN_TIME = datetime(2024, 5, 10)
