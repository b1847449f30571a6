"""Entry points for running the university directory jobs and reports on a data directory.

Jobs operate on copies under the session's checkpoint directory and return the data they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from starforge.sinks.scratch import materialize, new_scratch_path, create_scratch_table
from starforge.sources.locations import read_table, read_tables
from starforge.university import files, load, reports
from starforge.university.responses import validate_responses, get_rejected_responses
