"""Every job as a function of a session and the folder of an exported dataset.

A job that stores tables does so in a new lake under the session's shared checkpoint folder, and
returns what it reads back from there. Where SQL can state a result, the DuckDB statement follows
the function, and the tests hold the two against each other.
"""

# Every public function of these modules is such a job.
JOB_MODULES = (
    "publishing",
    "bronze",
    "silver",
    "gold",
    "runs",
    "upkeep",
    "streams",
    "quality",
    "orders",
    "payments",
    "users",
    "estimates",
    "abuse",
)
