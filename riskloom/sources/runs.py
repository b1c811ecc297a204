"""Training run records, from the experiment tracker's table and from job output directories."""

from typing import Any

from pyspark.sql import DataFrame

from riskloom.functions.frames import create_local_dataframe, union_all
from riskloom.sources.storage import Location
from riskloom.sources.tables import table_location

_RUNS_SCHEMA = """run_id bigint, model_name string, profile string, finished_at timestamp,
    val_metrics struct<f1_fraud: double>, holdout_metrics struct<f1_fraud: double>"""


def save_run(out: Location, record: dict[str, Any]) -> None:
    """Write or update a run's record."""
    (out / "runs" / f"{record['run_id']}.json").write_document(record)


def read_runs(data_dir: str, out: Location) -> tuple[DataFrame, str]:
    """Return the F1 scores of all known runs and a fingerprint of their source files. Either source may be absent."""
    sources = {
        "parquet": table_location(out.spark, data_dir, "model_runs"),
        "json": out / "runs",
    }
    existing = {fmt: source for fmt, source in sources.items() if source.exists()}
    dfs = [
        out.spark.read.schema(_RUNS_SCHEMA).format(fmt).load(source.path)
        for fmt, source in existing.items()
    ]
    runs = (
        union_all(dfs) if dfs else create_local_dataframe(out.spark, [], _RUNS_SCHEMA)
    )
    return runs, "-".join(source.fingerprint() for source in existing.values())
