"""A model registry that tracks the spam model versions under one path and which version is active.

The registry is append-only: registering adds a version and activating adds a record, so changes can be rolled back.
"""

import json
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from msgscan.models.forest import ForestModel
from msgscan.sources import filesystem


class ModelRegistry:
    """A directory of saved models, with one small JSON record per version and per activation."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def register(
        self, model: ForestModel, name: str, metrics: Mapping | None = None
    ) -> int:
        """Save a model as the next version without activating it."""
        version = len(self._records("versions")) + 1
        model_dir = f"models/version-{version}-{uuid.uuid4().hex[:8]}"
        model.save(self.spark, filesystem.join(self.path, model_dir))
        entry = {
            "version": version,
            "name": name,
            "trained_at": _now(),
            "metrics": dict(metrics or {}),
            "folder": model_dir,
        }
        self._add_record("versions", version, entry)
        return version

    def activate(self, version: int) -> None:
        self.describe(version)
        self._add_record(
            "activations",
            len(self._records("activations")) + 1,
            {"version": version, "since": _now()},
        )

    def roll_back(self) -> int:
        """Reactivate the most recently served version that is older than the active one."""
        active = self.active_version()
        history = (
            self._read(path)["version"]
            for path in reversed(self._records("activations"))
        )
        previous = next((version for version in history if version < active), None)
        if previous is None:
            raise ValueError(f"No version before {active} has been in service")
        self.activate(previous)
        return previous

    def is_serving(self) -> bool:
        return bool(self._records("activations"))

    def active_version(self) -> int:
        activations = self._records("activations")
        if not activations:
            raise FileNotFoundError(f"No trained model at {self.path}")
        return self._read(activations[-1])["version"]

    def describe(self, version: int) -> dict:
        """Return a version's metadata, including its name, training timestamp and metrics."""
        path = self._record_path("versions", version)
        if not filesystem.exists(self.spark, path):
            raise FileNotFoundError(f"No model version {version} at {self.path}")
        return self._read(path)

    def load(self, version: int | None = None) -> ForestModel:
        """Load a model version, defaulting to the active one."""
        return ForestModel.load(self.spark, self.folder_of(version))

    def folder_of(self, version: int | None = None) -> str:
        """Return the directory of a model version, defaulting to the active one."""
        entry = self.describe(self.active_version() if version is None else version)
        return filesystem.join(self.path, entry["folder"])

    def _record_path(self, record_type: str, record_id: int) -> str:
        return filesystem.join(self.path, record_type, f"{record_id:06d}.json")

    def _records(self, record_type: str) -> list[str]:
        return filesystem.glob(self.spark, self.path, f"{record_type}/*.json")

    def _add_record(self, record_type: str, record_id: int, content: dict) -> None:
        filesystem.write_text(
            self.spark,
            self._record_path(record_type, record_id),
            json.dumps(content, indent=2),
        )

    def _read(self, path: str) -> dict:
        return json.loads(filesystem.read_text(self.spark, path))


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")
