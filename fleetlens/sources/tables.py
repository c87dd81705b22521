"""Declared schemas of the fleet snapshot tables and readers for them.

Reading with a declared schema keeps a job's types fixed even when a collector writes a file with
a narrower or wider type, and lets streaming reads start without schema inference.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _B, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "server_groups": _schema(("server_group_id", _I), ("name", _S), ("parent_id", _I)),
    "fleet_servers": _schema(
        ("server_id", _L), ("name", _S), ("server_name", _S), ("description", _S),
        ("server_group_id", _I), ("product_version", _S),
    ),
    "property_values": _schema(("server_id", _L), ("prop_name", _S), ("prop_value", _S)),
    "db_files": _schema(
        ("server_id", _L), ("database_name", _S), ("file_id", _I), ("logical_name", _S),
        ("physical_name", _S), ("type_code", _I), ("type_desc", _S), ("size_pages", _L), ("used_pages", _L),
    ),
    "volumes": _schema(
        ("server_id", _L), ("name", _S), ("label", _S), ("drive_type", _I), ("total_bytes", _L),
        ("free_bytes", _L), ("is_system", _B), ("is_boot", _B),
    ),
    "backup_files": _schema(
        ("server_id", _L), ("database_name", _S), ("file_name", _S), ("folder", _S),
        ("size_bytes", _L), ("last_write_time", _TS),
    ),
    "db_principals": _schema(
        ("server_id", _L), ("database_name", _S), ("principal_id", _I), ("name", _S), ("type_desc", _S),
        ("sid", _S), ("is_fixed_role", _B), ("default_schema_name", _S),
    ),
    "role_members": _schema(
        ("server_id", _L), ("database_name", _S), ("role_principal_id", _I), ("member_principal_id", _I),
    ),
    "securables": _schema(
        ("server_id", _L), ("database_name", _S), ("class_desc", _S), ("major_id", _L), ("minor_id", _I),
        ("schema_name", _S), ("name", _S),
    ),
    "perm_grants": _schema(
        ("server_id", _L), ("database_name", _S), ("class", _I), ("class_desc", _S), ("major_id", _L),
        ("minor_id", _I), ("grantee_principal_id", _I), ("grantor_principal_id", _I),
        ("permission_name", _S), ("state_desc", _S),
    ),
    "session_snapshots": _schema(
        ("server_id", _L), ("snapshot_ts", _TS), ("session_id", _I), ("blocking_session_id", _I),
        ("status", _S), ("wait_type", _S), ("wait_ms", _L), ("login_name", _S), ("database_name", _S),
        ("command", _S),
    ),
    "op_logs": _schema(
        ("run_id", _L), ("seq", _L), ("ts", _TS), ("tool", _S), ("server_id", _L), ("level", _S),
        ("severity", _I), ("message", _S), ("is_retain", _B), ("is_flush", _B),
    ),
    "copy_jobs": _schema(
        ("job_id", _L), ("source_server_id", _L), ("source_database", _S), ("dest_server_id", _L), ("dest_database", _S),
        ("no_reloc", _B), ("use_existing", _B), ("force_folders", _B),
    ),
    "file_maps": _schema(("job_id", _L), ("logical_name", _S), ("restore_path", _S)),
    "folder_rules": _schema(("job_id", _L), ("volume_name", _S), ("path", _S)),
    "metric_definitions": _schema(("published_at", _TS), ("metric_key", _S), ("measure", _S)),
    "orders": _schema(
        ("o_orderkey", _L), ("o_custkey", _L), ("o_orderstatus", _S), ("o_totalprice", T.DoubleType()),
        ("o_orderdate", _TS), ("o_orderpriority", _S),
    ),
}

FLEET_TABLES = (
    "fleet_servers", "server_groups", "property_values", "db_files", "volumes", "backup_files",
    "db_principals", "role_members", "securables", "perm_grants", "session_snapshots", "op_logs",
)


def table_path(root: str, name: str) -> str:
    """Path of one snapshot table inside a snapshot folder."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table; declared tables get their schema, others are read as written."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a snapshot table's files as a stream with its declared schema.

    A table stored as a folder streams every file that lands in it; a table stored as one file
    streams that file and any later ``name-*.parquet`` files beside it.
    """
    from fleetlens.sources.curated import is_directory

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if not is_directory(spark, path):
        path = os.path.join(root, name + "*.parquet")
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one snapshot folder: ``Tables(spark, root).db_files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
