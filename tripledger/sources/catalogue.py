"""Trips tables known by a name, whose whole content is replaced in one step.

The name is a catalogue view over the folder that holds the current version.
A new version is written to a folder of its own and the view is then replaced,
a single change in the catalogue: readers see the old version or the new one,
and a process that dies in between leaves the old one in place. Old folders
stay for readers that have begun with them.

A table may also be given as a path. Its folder is then exchanged by renames
(see ``storage.swap_in``), which can't be one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tripledger.schema import TRIPS_COLUMNS
from tripledger.sources.storage import swap_in

_FOLDER = "trips.folder"


def is_name(table: str) -> bool:
    """Whether ``table`` is a catalogue name, not a path."""
    return "/" not in table and ":" not in table


def publish(spark: SparkSession, name: str, folder: str) -> None:
    """Let ``name`` stand for the trips in ``folder`` from now on."""
    columns = ", ".join(TRIPS_COLUMNS)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{_FOLDER}' = '{folder}') AS SELECT {columns} FROM parquet.`{folder}`")


def folder_of(spark: SparkSession, table: str) -> str:
    """Folder of the table's current version."""
    if not is_name(table):
        return table
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{_FOLDER}')").first()["value"]


def next_folder(spark: SparkSession, table: str, work: str) -> str:
    """Where to write the table's next version: beside the current one, or in ``work`` for a path."""
    if not is_name(table):
        return f"{work}/next_version"
    return f"{folder_of(spark, table).rsplit('/', 1)[0]}/version-{uuid.uuid4().hex}"


def put_in_place(spark: SparkSession, fresh: str, table: str, work: str) -> None:
    """Make the complete version in ``fresh`` the table's content."""
    if is_name(table):
        publish(spark, table, fresh)
    else:
        swap_in(spark, fresh, table, f"{work}/previous_version")
