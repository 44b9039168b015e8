"""Reading the raw workshop tables with their declared schemas, and writing snapshots.

A raw table is one Parquet file (or folder) per table, named ``<table>.parquet``
under a base folder. Nothing is inferred: the file's own schema is compared
with the declaration and the table is then read with the declared schema, so a
drifted file fails loudly instead of flowing on with the wrong types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wrenchworks.schema import CORE_TABLES, SIDE_TABLES, TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def schema_problems(spark: SparkSession, path: str, spec: TableSpec) -> list[str]:
    """Differences between the file's schema and the declaration (empty if none)."""
    found = _shape(spark.read.parquet(path).schema)
    wanted = _shape(spec.schema)
    if found == wanted:
        return []
    problems = []
    fmap, wmap = dict(found), dict(wanted)
    for name, typ in wanted:
        if name not in fmap:
            problems.append(f"{spec.name}.{name}: missing")
        elif fmap[name] != typ:
            problems.append(f"{spec.name}.{name}: {fmap[name]} instead of {typ}")
    for name, _ in found:
        if name not in wmap:
            problems.append(f"{spec.name}.{name}: not declared")
    if not problems:
        problems.append(f"{spec.name}: columns out of order")
    return problems


def read_table(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw table with its declared schema, failing on schema drift."""
    spec = SIDE_TABLES[name] if name in SIDE_TABLES else TABLES[name]
    path = table_path(base_dir, name)
    if check:
        problems = schema_problems(spark, path, spec)
        if problems:
            raise SchemaMismatch("; ".join(problems))
    return spark.read.schema(spec.schema).parquet(path)


class Workshop(Mapping):
    """An immutable bundle of named workshop DataFrames.

    Writes never change a bundle; ``replace`` returns a new one.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self._tables[name]

    def __iter__(self):
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self._tables[name]
        except KeyError as e:
            raise AttributeError(name) from e

    def replace(self, **tables: DataFrame) -> "Workshop":
        return Workshop({**self._tables, **tables})

    @property
    def spark(self) -> SparkSession:
        return next(iter(self._tables.values())).sparkSession


def load_workshop(
    spark: SparkSession, base_dir: str, names: Iterable[str] = CORE_TABLES, check: bool = True
) -> Workshop:
    """Lazily read the named raw tables (all nine workshop tables by default)."""
    return Workshop({n: read_table(spark, base_dir, n, check=check) for n in names})


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and read it back.

    Reading the written files back cuts the lineage, so later steps never
    recompute the inputs and a lost executor only costs re-reading files.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table written as part files) rather than one file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that hold a ``_SUCCESS`` marker, in order of their names."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(s.getPath().getParent().toString()) for s in fs.globStatus(markers) or [])


def finished_attempt(spark: SparkSession, path: str) -> str | None:
    """The first ``path/attempt=*`` folder holding a ``_SUCCESS`` marker, if any."""
    return next(iter(finished_folders(spark, f"{path}/attempt=*")), None)


# Property of a catalog entry that names the folder of raw tables it was made from.
SOURCE_PROPERTY = "workshop.source"


def register_table(spark: SparkSession, database: str, name: str, path: str, source: str = "", rows: str = "true") -> None:
    """Let ``database.name`` in the catalog show the snapshot at ``path``, or its ``rows`` that meet a condition.

    The name is switched over in one step, so readers in any session find the
    old snapshot or the new one, never none.
    """
    quoted = path.replace("`", "``")
    made_from = source.rstrip("/").replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE OR REPLACE VIEW {database}.{name} TBLPROPERTIES ('{SOURCE_PROPERTY}' = '{made_from}') "
        f"AS SELECT * FROM parquet.`{quoted}` WHERE {rows}"
    )


def source_of(spark: SparkSession, database: str, name: str) -> str | None:
    """The folder of raw tables that ``database.name`` was made from, if it is registered."""
    if not spark.catalog.tableExists(f"{database}.{name}"):
        return None
    properties = spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()
    return next((r.value for r in properties if r.key == SOURCE_PROPERTY), None)
