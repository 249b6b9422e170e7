"""A registry of detector versions that tracks the serving model and its promotion history."""

from dataclasses import replace

from pyspark.sql import SparkSession

from logsieve.errors import UnusableModelError
from logsieve.filesystem import FileSystem, Journal
from logsieve.model import Detector
from logsieve.sources.models import ModelStore


class ModelRegistry:
    """An append-only registry of immutable versions. Operations are journalled; the latest entry holds the state."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.versions = ModelStore(spark, f"{path}/versions")
        self._journal = Journal(FileSystem(spark, path), f"{path}/journal")

    def register(self, model: Detector) -> Detector:
        """Save a model as the next version without promoting it, and return a copy named after that version."""
        state = self._state()
        registered = replace(model, name=f"v{state['versions'] + 1}")
        self.versions.save(registered)
        self._record(
            f"registered {model.name} as {registered.name}",
            state,
            versions=state["versions"] + 1,
        )
        return registered

    def promote(self, version: str) -> None:
        """Promote a registered version to serving. Running jobs pick it up on their next restart."""
        self.versions.load(version)
        state = self._state()
        self._record(f"promoted {version}", state, served=[*state["served"], version])

    def roll_back(self) -> None:
        """Roll back to the previous serving version."""
        state = self._state()
        if len(state["served"]) < 2:
            raise UnusableModelError(
                "There is no earlier serving model to roll back to"
            )
        self._record(
            f"rolled back {state['served'][-1]}", state, served=state["served"][:-1]
        )

    def serving(self) -> Detector:
        promoted_versions = self._state()["served"]
        if not promoted_versions:
            raise UnusableModelError("No model has been promoted yet")
        return self.versions.load(promoted_versions[-1])

    def predecessor(self) -> Detector | None:
        """Return the model that ``roll_back`` would restore, if any."""
        promoted_versions = self._state()["served"]
        return (
            self.versions.load(promoted_versions[-2])
            if len(promoted_versions) > 1
            else None
        )

    def history(self) -> list[str]:
        """Return a description of each registry operation, oldest first."""
        return [
            self._journal.entry(index + 1)["step"]
            for index in range(len(self._journal))
        ]

    def _state(self) -> dict:
        return self._journal.entry() or {"number": 0, "versions": 0, "served": []}

    def _record(self, action: str, state: dict, **updates: object) -> None:
        self._journal.append(
            state | updates | {"number": state["number"] + 1, "step": action},
            after=state["number"],
        )
