"""JSON persistence for models with a small number of numeric parameters."""

from __future__ import annotations

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import SparkSession

from quotelake.sources.files import Folder


class JsonPersistenceMixin:
    """Save and load a dataclass as JSON in any folder accessible to Spark."""

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create_text(
            "model.json", json.dumps(asdict(self), indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(Folder(spark, path).read_text("model.json")))
