"""Checkpoints for resuming an interrupted boosting run."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.functions.inputs import build_input_array
from creditloom.models.objective import Objective
from creditloom.storage.folders import (
    exists,
    list_visible_entries,
    read_json,
    write_json,
)


class TrainingCheckpoint:
    """A folder with the metadata of one run and a JSON file per finished tree.

    Reopening it with different settings, features, training rows or ``details`` raises a
    ``ValueError``, since new trees would be inconsistent with the saved ones.
    """

    def __init__(
        self,
        folder: str,
        df: DataFrame,
        features: Sequence[str],
        params: Objective,
        held_out: Column | None = None,
        **details: Any,
    ) -> None:
        self._spark = df.sparkSession
        self._trees = f"{folder}/trees"
        metadata = {
            "settings": asdict(params),
            "features": list(features),
            "training_rows": _fingerprint(df, features),
            **details,
        }
        if held_out is not None:
            metadata["held_out_rows"] = _fingerprint(df.filter(held_out), features)
        if not exists(self._spark, f"{folder}/run.json"):
            write_json(self._spark, f"{folder}/run.json", metadata)
        saved_metadata = read_json(self._spark, f"{folder}/run.json")
        if changed_keys := [
            key
            for key in metadata | saved_metadata
            if metadata.get(key) != saved_metadata.get(key)
        ]:
            raise ValueError(
                f"cannot resume the run in {folder}: its {', '.join(changed_keys)} differ"
            )

    def finished_trees(self) -> list[Any]:
        """Load the trees saved so far, in order."""
        file_names = list_visible_entries(self._spark, self._trees)
        return [
            read_json(self._spark, f"{self._trees}/{file_name}")
            for file_name in file_names
        ]

    def record(self, tree_no: int, tree: Any) -> None:
        """Save a finished tree atomically and at most once."""
        write_json(self._spark, f"{self._trees}/{tree_no:06d}.json", tree)


def _fingerprint(df: DataFrame, features: Sequence[str]) -> list[int | None]:
    row_hash = F.hash("label", build_input_array(features, df.columns, missing="keep"))
    return list(df.filter("label IN (0, 1)").agg(F.count("*"), F.sum(row_hash)).first())
