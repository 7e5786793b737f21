"""Kafka client settings from an INI file and the environment."""

import os
from configparser import ConfigParser
from dataclasses import dataclass, field

ENVIRONMENT_PREFIX = "TICKLOOM_KAFKA_"
# Options used by other Kafka clients that do not apply to Spark, which manages offsets itself.
_SPARK_EXCLUDED_OPTIONS = ("api.version", "consumer.timeout.ms", "enable.auto.commit")


@dataclass(frozen=True)
class ClientSettings:
    """Options for Spark's Kafka connector. They may contain passwords, so they are excluded from ``repr``."""

    producer: dict[str, str] = field(default_factory=dict, repr=False)
    consumer: dict[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> "ClientSettings":
        """Load options in increasing precedence: ``[common]``, the client's own section, ``TICKLOOM_KAFKA_<NAME>``.

        Option names may use dots or underscores. Raises ``FileNotFoundError`` if ``path`` is given but does not exist.
        """
        parser = ConfigParser(inline_comment_prefixes=(";",), interpolation=None)
        if path:
            with open(path, encoding="utf-8") as file:
                parser.read_file(file)
        env_items = [
            (name.removeprefix(ENVIRONMENT_PREFIX), value)
            for name, value in os.environ.items()
            if name.startswith(ENVIRONMENT_PREFIX)
        ]

        def build_options(role: str) -> dict[str, str]:
            file_items = [
                item
                for section in ("common", role)
                if section in parser
                for item in parser.items(section)
            ]
            merged = {
                name.lower().replace("_", "."): value
                for name, value in file_items + env_items
            }
            offset_reset = merged.pop("auto.offset.reset", None)
            options = {
                f"kafka.{name}": value
                for name, value in merged.items()
                if name not in _SPARK_EXCLUDED_OPTIONS
            }
            return options | (
                {"startingOffsets": offset_reset}
                if offset_reset and role == "consumer"
                else {}
            )

        return cls(build_options("producer"), build_options("consumer"))
