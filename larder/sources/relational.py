"""Relational stores: a JDBC database, or catalog tables standing in for one.

Both offer the same small surface the loads need: a connectivity check,
drop-and-recreate with declared column types, a typed read and an append.
A JDBC read is split into ``num_partitions`` range queries on a numeric
column when bounds are given, so a large table is read in parallel.
"""

from __future__ import annotations

import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession

from larder.sinks.catalog import ensure_database


class CatalogStore:
    """Tables of one catalog database, stored as Parquet under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark, self.database, self.location = spark, database, location.rstrip("/")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def ping(self) -> None:
        ensure_database(self.spark, self.database, self.location)
        self.spark.sql("SELECT 1").collect()

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def recreate(self, table: str, ddl: str) -> None:
        """Drop the table and create it empty with declared types.

        The new table gets a fresh folder, so no file of the dropped one
        can reappear in it.
        """
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(table)}")
        loc = f"{self.location}/{table}/{_uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {self.name(table)} ({ddl}) USING parquet LOCATION '{loc}'")

    def create_if_missing(self, table: str, ddl: str) -> None:
        if not self.exists(table):
            self.recreate(table, ddl)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def append(self, df: DataFrame, table: str) -> None:
        df.write.insertInto(f"{self.database}.{table}")


class JdbcStore:
    """A JDBC database.  ``properties`` carries user, password and driver."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str] | None = None,
                 ping_sql: str = "SELECT 1 AS ok", batch_size: int = 1000):
        self.spark, self.url = spark, url
        self.properties = dict(properties or {})
        self.ping_sql, self.batch_size = ping_sql, batch_size

    def _reader(self):
        r = self.spark.read.format("jdbc").option("url", self.url).option("preferTimestampNTZ", "true")
        for k, v in self.properties.items():
            r = r.option(k, v)
        return r

    def ping(self) -> None:
        self._reader().option("query", self.ping_sql).load().collect()

    def recreate(self, table: str, ddl: str, column_types: str | None = None) -> None:
        w = self.spark.createDataFrame([], ddl).write.mode("overwrite").option("batchsize", self.batch_size)
        if column_types:
            w = w.option("createTableColumnTypes", column_types)
        w.jdbc(self.url, table, properties=self.properties)

    def read(self, table: str, partition_column: str | None = None, lower: int | None = None,
             upper: int | None = None, num_partitions: int = 1) -> DataFrame:
        r = self._reader().option("dbtable", table)
        if partition_column and lower is not None and upper is not None:
            r = (r.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
        return r.load()

    def read_evenly(self, table: str, column: str, parts: int) -> DataFrame:
        """A table in up to ``parts`` ranges of a numeric column with about as many rows each.

        The database itself finds the bounds, so gaps and clusters in the column don't
        leave one connection with most of the rows.
        """
        found = self._reader().option("query", bounds_query(table, column, parts)).load().collect()
        return self.spark.read.jdbc(self.url, table, predicates=range_predicates(column, [row[0] for row in found]),
                                    properties={"preferTimestampNTZ": "true", **self.properties})

    def append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").option("batchsize", self.batch_size).jdbc(
            self.url, table, properties=self.properties)


def bounds_query(table: str, column: str, parts: int) -> str:
    """SQL for the greatest value in each of ``parts`` equal shares of a table's rows."""
    return (f"SELECT MAX({column}) AS bound FROM (SELECT {column}, NTILE({parts}) OVER (ORDER BY {column}) AS part "
            f"FROM {table} WHERE {column} IS NOT NULL) shares GROUP BY part")


def range_predicates(column: str, bounds: list) -> list[str]:
    """Conditions that together hold for every row once; rows without a value go with the first."""
    *inner, _ = sorted(set(bounds)) or [None]
    after = ["", *(f"{column} > {bound}" for bound in inner)]
    upto = [*(f"{column} <= {bound}" for bound in inner), ""]
    ranges = [" AND ".join(filter(None, pair)) or "1 = 1" for pair in zip(after, upto)]
    return [f"{ranges[0]} OR {column} IS NULL", *ranges[1:]]


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              **partitioning) -> DataFrame:
    """Every row of a relational table or a ``(SELECT ...) alias`` subquery."""
    return JdbcStore(spark, url, properties).read(table, **partitioning)
