"""The model registry: a history of stage changes, the current stage of every version, and the stored bundles."""

from pyspark.sql import DataFrame

from riskloom.functions.frames import extend, create_local_dataframe, aggregate_by
from riskloom.functions.text import string
from riskloom.models.bundle import Bundle
from riskloom.operators.releases import current_versions, release_plan, stage_changes
from riskloom.sources.storage import Location
from riskloom.sources.tables import SCHEMAS
from riskloom.sources.upsert import UpsertTable

_STAGE_CHANGE_SCHEMA = (
    "model_name string, model_version int, run_id bigint, stage string"
)


class Registry:
    """Model registry that commits each change under one load ID, making it atomic and idempotent."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder
        self.history = UpsertTable(folder / "history", SCHEMAS["registry_events"])
        self.stages = UpsertTable(
            folder / "stages", SCHEMAS["registry_events"], current_versions
        )

    @classmethod
    def within(cls, output_folder: Location) -> "Registry":
        """Return the registry under an output folder."""
        return cls(output_folder / "registry")

    def copy_from(self, source: Location) -> None:
        """Import the events that are missing here from another registry's event table.

        Raises ValueError if a new event reuses a change ID, or assigns an existing version to a different run.
        """
        history_df = self.history.read()
        new_df = source.read_table(self.history.schema).subtract(history_df)
        if self.history.load_ids():
            keys = ["model_name", "model_version"]
            run_conflicts = new_df.join(history_df, keys, "left_semi").join(
                history_df, [*keys, "run_id"], "left_anti"
            )
            if (
                conflict := new_df.join(history_df, "change_id", "left_semi")
                .unionByName(run_conflicts)
                .first()
            ):
                raise ValueError(
                    f"change {conflict.change_id} of {source.path} ({conflict.model_name} version {conflict.model_version}) "
                    f"collides with the history in {self.folder.path}"
                )
        self._commit(f"copy-{source.fingerprint()}", new_df)

    def step_name(self, action: str) -> str:
        """Return a load ID for ``action`` that is stable until a different action changes the registry."""
        return f"{action}-{sum(not load_id.startswith(f'{action}-') for load_id in self.history.load_ids())}"

    def record(self, load_id: str, changes: DataFrame) -> None:
        """Append stage changes (``model_name``, ``model_version``, ``run_id``, ``stage``) after all earlier ones."""
        history_df = self.history.read(before=load_id)
        latest = aggregate_by(
            history_df,
            [],
            last="struct(max(change_id) AS change_id, max(changed_at) AS changed_at)",
        )
        events = extend(
            changes.withColumn("last", latest.scalar()),
            change_id="coalesce(last.change_id, 0) + 1 + monotonically_increasing_id()",
            changed_at="greatest(current_timestamp(), last.changed_at)",
        )
        self._commit(load_id, events)

    def _commit(self, load_id: str, events: DataFrame) -> None:
        self.stages.upsert(load_id, self.history.upsert(load_id, events))

    def register(
        self, model_name: str, run_id: int, bundle: Bundle, stage: str = "Staging"
    ) -> int:
        """Register a run's bundle as a model version and return the version number. Idempotent per run.

        A bundle that already has a version number keeps it if it is higher than all registered versions.
        """
        versions = aggregate_by(
            self.stages.read().filter(f"model_name = {string(model_name)}"),
            [],
            highest="coalesce(max(model_version), 0)",
            of_run=f"max(if(run_id = {run_id}L, model_version, NULL))",
        ).first()
        if versions.of_run is not None:
            return versions.of_run
        version = max(
            versions.highest + 1,
            int(bundle.version) if bundle.version.isdecimal() else 0,
        )
        bundle.save(self._bundle_folder(model_name, version))
        change = {
            "model_name": model_name,
            "model_version": version,
            "run_id": run_id,
            "stage": stage,
        }
        self.record(
            f"register-{model_name}-{version}",
            create_local_dataframe(self.folder.spark, [change], _STAGE_CHANGE_SCHEMA),
        )
        return version

    def promote(self, model_name: str, version: int) -> None:
        """Promote a version to Production and archive the ones it replaces. Promote an older version to roll back."""
        load_id = self.step_name(f"promote-{model_name}-{version}")
        winner = {"model_name": model_name, "challenger_version": version}
        winners = create_local_dataframe(
            self.folder.spark, [winner], "model_name string, challenger_version int"
        )
        self.record(
            load_id,
            stage_changes(
                release_plan(
                    current_versions(self.history.read(before=load_id)), winners
                )
            ),
        )

    def latest_version(self, model_name: str, stage: str) -> int | None:
        """Return the model's highest version in a stage, or None if there is none."""
        stage_df = self.stages.read().filter(
            f"model_name = {string(model_name)} AND stage = {string(stage)}"
        )
        return aggregate_by(stage_df, [], version="max(model_version)").first().version

    def load(self, model_name: str, stage: str = "Production") -> Bundle:
        """Load the bundle of the model's highest version in a stage."""
        version = self.latest_version(model_name, stage)
        if version is None:
            raise LookupError(f"no version of {model_name} is in {stage}")
        return self.load_version(model_name, version)

    def load_version(self, model_name: str, version: int) -> Bundle:
        """Load a version's bundle, raising LookupError if the bundle is not stored."""
        if (bundle := self.stored(model_name, version)) is None:
            raise LookupError(
                f"version {version} of {model_name} is known, but its model is not in the registry"
            )
        return bundle

    def stored(self, model_name: str, version: int) -> Bundle | None:
        """Load a version's bundle, or return None if the bundle is not stored."""
        folder = self._bundle_folder(model_name, version)
        return Bundle.load(folder, str(version)) if folder.exists() else None

    def adopt(self, model_name: str, bundle: Bundle) -> None:
        """Save the bundle of a version whose history was imported, unless it is already stored."""
        folder = self._bundle_folder(model_name, int(bundle.version))
        if not (folder / "threshold.json").exists():
            bundle.save(folder)

    def run_of(self, model_name: str, version: int) -> int:
        """Return the ID of the run that produced a version."""
        predicate = f"model_name = {string(model_name)} AND model_version = {version}"
        return self.stages.read().filter(predicate).first().run_id

    def _bundle_folder(self, model_name: str, version: int) -> Location:
        return self.folder / "bundles" / model_name / version
