"""Job output directories and reliable checkpoints."""

import json
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Set per write, because reruns and commits rely on them regardless of the cluster's defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    active_dir = context.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if not active_dir:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.expr("count(*) AS n_rows")))
    return materialized, observation.get["n_rows"]


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize as Parquet, for wide DataFrames whose downstream steps benefit from column pruning."""
    return (resolve_output_dir(df.sparkSession, None) / "pinned").write_table(df)


@dataclass(frozen=True)
class Location:
    """A directory or file path. Writing a table only ever overwrites this library's earlier output at that path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write Parquet and return the written table, so that downstream steps do not recompute it."""
        self._writer(df, partition_by).parquet(self.path)
        table = self.read_table(df.schema)
        return (
            table.selectExpr(*(f"`{name}`" for name in df.columns))
            if partition_by
            else table
        )

    def write_counted(
        self, df: DataFrame, partition_by: Sequence[str] = (), /, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``write_table``, but also return aggregate metrics observed during the write."""
        observation = Observation()
        observed = df.observe(
            observation,
            *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items()),
        )
        return self.write_table(observed, partition_by), observation.get

    def write_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write Parquet with dynamic partition overwrite, replacing only the partitions present in ``df``."""
        self._writer(df, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read Parquet. An empty partitioned table requires an explicit schema."""
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            self.path
        )

    def write_json(
        self, df: DataFrame, partition_by: Sequence[str] = (), mode: str = "overwrite"
    ) -> None:
        """Write JSON lines, keeping nulls and full precision."""
        self._writer(df, partition_by, mode).options(**JSON_OPTIONS).json(self.path)

    def write_report(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize a DataFrame, write it as JSON lines and return it."""
        report = materialize(df)
        self.write_json(report, partition_by)
        return report

    def write_csv(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write CSV with a header in every part file, leaving field values unchanged."""
        self._writer(df, partition_by).options(**_CSV_OPTIONS).csv(self.path)

    def write_document(self, content: Any) -> None:
        """Write settings or small results as a single JSON file."""
        file_system, path = self._hadoop()
        stream = file_system.create(path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_document(self) -> Any:
        """Read a JSON file written by ``write_document``."""
        file_system, path = self._hadoop()
        if not file_system.exists(path):
            raise FileNotFoundError(self.path)
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def find_document(self) -> Any:
        """Like ``read_document``, but return None if the file is missing or only partially written."""
        try:
            return self.read_document()
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._hadoop()
        return file_system.exists(path)

    def qualified_path(self) -> str:
        """Return the fully qualified path, for readers that do not know the cluster's default file system."""
        file_system, path = self._hadoop()
        return file_system.makeQualified(path).toString()

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        file_system, path = self._hadoop()
        return file_system.isFile(path)

    def finished_tables(self) -> list[str]:
        """Return the sorted names of the committed tables in this directory."""
        file_system, pattern = (self / "*/_SUCCESS")._hadoop()
        return sorted(
            status.getPath().getParent().getName()
            for status in file_system.globStatus(pattern) or ()
        )

    def fingerprint(self) -> str:
        """Hash the metadata of files under this path to detect additions, removals and rewrites. No content is read."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        return files.selectExpr(
            "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
        ).first()[0]

    def _writer(
        self, df: DataFrame, partition_by: Sequence[str], mode: str = "overwrite"
    ) -> DataFrameWriter:
        """Create a writer. A hidden marker file beside each output table ensures user data is never overwritten."""
        parent, _, name = self.path.rstrip("/").rpartition("/")
        marker = Location(self.spark, parent or ".") / f".{name}.riskloom"
        if not marker.exists():
            if self.exists():
                raise FileExistsError(
                    f"{self.path} is not an earlier output; choose another output folder"
                )
            marker.write_document({})
        return df.write.mode(mode).options(**_WRITE_OPTIONS).partitionBy(*partition_by)

    def _hadoop(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new path under the checkpoint directory."""
    if out_dir:
        return Location(spark, str(out_dir))
    return Location(spark, get_checkpoint_dir(spark)) / f"riskloom-{uuid.uuid4().hex}"
