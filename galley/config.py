"""Deployment configuration loaded from a TOML file: the warehouse location and its data sources.

Secrets are never stored in the file. Instead, a section names the environment variable that holds its password.
"""

import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

from pyspark.sql import SparkSession

from galley.plans.chain_data import ChainData
from galley.plans.facts import ReviewAnalysis, analyze_with_lexicon
from galley.plans.review_analysis import MODEL_URL_SETTING, get_hosted_analysis
from galley.sources.database import Database, Ranges
from galley.sources.interfaces import Topic
from galley.sources.parquet import ParquetFolder
from galley.sources.topic import FileTopic, KafkaTopic, sasl_plain
from galley.sources.warehouse import Warehouse


class ConfigError(ValueError):
    """Raised when configuration required by a command is missing or invalid."""


@dataclass(frozen=True)
class Config:
    """Config file sections. `source` and `topic` each specify either a Parquet `folder` or a live system."""

    warehouse: dict = field(default_factory=dict)
    source: dict = field(default_factory=dict)
    topic: dict = field(default_factory=dict)
    reviews: dict = field(default_factory=dict)
    spark: dict = field(default_factory=dict)

    @classmethod
    def load(cls, path: str | Path) -> Self:
        try:
            sections = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise ConfigError(f"Cannot read {path}: {error}") from error
        if unknown_sections := sections.keys() - cls.__dataclass_fields__.keys():
            raise ConfigError(
                f"Unknown sections in {path}: {', '.join(sorted(unknown_sections))}"
            )
        return cls(**sections)

    def open_warehouse(self, spark: SparkSession) -> Warehouse:
        return Warehouse(
            spark,
            self._required("warehouse", "root"),
            self.warehouse.get("name", "galley"),
        )

    def open_source(self, spark: SparkSession) -> ParquetFolder | Database:
        if "folder" in self.source:
            return ParquetFolder(spark, self.source["folder"])
        return self.open_database(spark)

    def open_database(self, spark: SparkSession) -> Database:
        auth_options = (
            {"user": self.source["user"], "password": self._password("source")}
            if "user" in self.source
            else {}
        )
        ranges = {
            table: Ranges(**range_config)
            for table, range_config in self.source.get("ranges", {}).items()
        }
        options = self.source.get("options", {}) | auth_options
        return Database(
            spark,
            self._required("source", "url"),
            options,
            self.source.get("schema"),
            ranges,
        )

    def open_topic(self, spark: SparkSession) -> Topic:
        if "folder" in self.topic:
            return FileTopic(
                ParquetFolder(spark, self.topic["folder"]),
                **self._optional("topic", "files_per_batch"),
            )
        auth_options = (
            sasl_plain(self.topic["user"], self._password("topic"))
            if "user" in self.topic
            else {}
        )
        return KafkaTopic(
            spark,
            self._required("topic", "servers"),
            self._required("topic", "name"),
            self.topic.get("options", {}) | auth_options,
            **self._optional("topic", "messages_per_batch"),
        )

    def review_analysis(self, spark: SparkSession) -> ReviewAnalysis:
        """Return the analyzer set in `reviews` (recorded responses or lexicon), otherwise the session's hosted model.

        Each review is classified only once, so missing configuration raises an error instead of silently falling back.
        """
        if "replies_folder" in self.reviews:
            return ChainData(spark, self.reviews["replies_folder"]).recorded_analysis
        if self.reviews.get("word_lists"):
            return analyze_with_lexicon
        if analyze := get_hosted_analysis(spark):
            return analyze
        raise ConfigError(
            f"Set {MODEL_URL_SETTING}, or in [reviews] either `replies_folder` or `word_lists = true`"
        )

    def _required(self, section: str, key: str) -> str:
        if key not in getattr(self, section):
            raise ConfigError(f"The section [{section}] needs `{key}`")
        return getattr(self, section)[key]

    def _optional(self, section: str, key: str) -> dict:
        return {
            name: value for name, value in getattr(self, section).items() if name == key
        }

    def _password(self, section: str) -> str:
        env_var = self._required(section, "password_variable")
        if env_var not in os.environ:
            raise ConfigError(f"The environment variable {env_var} is not set")
        return os.environ[env_var]
