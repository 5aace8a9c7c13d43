"""A copy of the warehouse without personal data, over which the reports give the same figures."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import read_table, table_path

#: Customer columns that are empty in a shared copy.
PERSONAL = ("email", "first_name", "last_name")

#: Characters of a stand-in, as many as a stored customer id can have.
STAND_IN = 36


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in hexadecimal digits, null for null. Without the secret nobody can tell which text it is of."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def share_copy(spark: SparkSession, tables: dict[str, DataFrame], folder: str, secret: str) -> dict[str, DataFrame]:
    """Write the tables to a new folder with stand-ins for customer ids and without contact data; returns them read back.

    Equal ids get equal stand-ins in every table and, with the same secret, in every copy. The secret is part of the query
    plan and not of the copy, so event logs of this job should not be shared. An existing folder is an error.
    """
    if not secret:
        raise ValueError("A shared copy needs a secret, as anyone could work out stand-ins made without one")
    for name, table in tables.items():
        if "customer_id" in table.columns:
            table = table.withColumn("customer_id", F.substring(keyed_digest(F.col("customer_id"), secret), 1, STAND_IN))
        table = table.withColumns({c: F.lit(None).cast(table.schema[c].dataType) for c in PERSONAL if name == "customers"})
        table.write.mode("errorifexists").parquet(table_path(folder, name))
    return {name: read_table(spark, folder, name) for name in tables}
