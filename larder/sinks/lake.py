"""The layered Parquet lake (``<lake>/<layer>/<table>``) and path guards."""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import DataFrame


# Schemes that lead to the same store.
_ALIASES = {"s3a": "s3", "s3n": "s3", "webhdfs": "hdfs", "swebhdfs": "hdfs", "abfss": "abfs", "wasbs": "wasb"}


def _norm(path: str) -> tuple[str, str]:
    """The store of a path, empty where it names none or the local disk, and its plain folder."""
    scheme, host, folder = re.fullmatch(r"(?:([A-Za-z][\w+.-]+):(?://([^/]*))?)?(.*)", path, re.DOTALL).groups()
    scheme = (scheme or "file").lower()
    # Ports are left out: one store may be named with and without its default port.
    host = re.sub(r":\d*$", "", host or "").lower()
    store = "" if scheme == "file" else f"{_ALIASES.get(scheme, scheme)}://{host}"
    return store, "/" + posixpath.abspath(folder).strip("/")


def refuse_overlap(source: str, destination: str) -> None:
    """Refuse a destination equal to or inside the source (or the reverse).

    Overwriting a Parquet folder while it is being read fails mid-way and
    destroys the data, so the check runs before any write starts.
    """
    (store, s), (other, d) = _norm(source), _norm(destination)
    # A path without a store may be in any, so only two named and different ones are apart.
    apart = store and other and store != other
    if not apart and ((s + "/").startswith(d.rstrip("/") + "/") or (d + "/").startswith(s.rstrip("/") + "/")):
        raise ValueError(f"destination {destination!r} overlaps source {source!r}")


def layer_path(lake: str, layer: str, table: str) -> str:
    return f"{lake.rstrip('/')}/{layer}/{table}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; an empty frame still writes its schema."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(df: DataFrame, lake: str, layer: str, table: str) -> str:
    """Replace the snapshot of ``table`` in ``layer`` (only the newest survives)."""
    return write_parquet(df, layer_path(lake, layer, table), mode="overwrite")
