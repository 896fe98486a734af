"""Document collections and landing JSON as folders of files.

``append_documents`` adds a batch to a collection without de-duplication (a
retried load appears twice, as with an insert-many); ``landing_json`` writes
one landing run as JSON records under ``<prefix>/<system>/<entity>/<run>``,
refusing to overwrite an existing run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

LANDING_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def append_documents(df: DataFrame, collections: str, collection: str, fmt: str = "parquet") -> str:
    path = f"{collections.rstrip('/')}/{collection}"
    df.write.mode("append").format(fmt).save(path)
    return path


def landing_json(df: DataFrame, prefix: str, system: str, entity: str, run_id: str) -> str:
    """Write one dataset of a landing run; null fields are kept."""
    path = f"{prefix.rstrip('/')}/{system}/{entity}/{run_id}"
    (df.write.mode("errorifexists").option("ignoreNullFields", "false")
       .option("timestampNTZFormat", LANDING_TIMESTAMP_FORMAT).option("dateFormat", "yyyy-MM-dd")
       .json(path))
    return path
