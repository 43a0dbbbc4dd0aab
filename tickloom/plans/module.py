"""Compose rules that read each other's output as named streams and publish results to topics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.operators.conform import conform_to_schema


class RuleModule:
    """Registry of named streams and published topics, kept lazy so unused rules never run.

    Streams and topics are separate. When a rule writes to an existing stream, downstream rules
    read the union of all producers' rows, but the rule's topic receives only its own rows.
    """

    def __init__(self, **inputs: DataFrame):
        self.streams: dict[str, DataFrame] = inputs
        self.outputs: dict[str, DataFrame] = {}

    def __getitem__(self, stream: str) -> DataFrame:
        if stream not in self.streams:
            raise KeyError(
                f"no stream is named {stream!r}; the streams are {sorted(self.streams)}"
            )
        return self.streams[stream]

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, resolving each `{Name}` placeholder to the stream of that name."""
        spark = next(iter(self.streams.values())).sparkSession
        return spark.sql(query, **self.streams)

    def derive(self, stream: str, df: DataFrame) -> DataFrame:
        """Add a rule's output to a stream for downstream rules without publishing it.

        If the stream already exists, `df` must be compatible with its schema and is returned
        conformed to that schema.
        """
        return _merge_into(self.streams, stream, df)

    def publish(
        self,
        df: DataFrame,
        *,
        into: str | None = None,
        name: str | None = None,
        label: str | None = None,
    ) -> None:
        """Publish a rule's output to a topic, and also add it to the stream `into` if given.

        The topic name is `label`, falling back to the rule's `name` and then to the stream name.
        """
        topic = next(
            (candidate for candidate in (label, name, into) if candidate is not None),
            None,
        )
        if topic is None:
            raise ValueError(
                "a published rule needs a label, a name or an output stream"
            )
        _merge_into(self.outputs, topic, df if into is None else self.derive(into, df))


def _merge_into(registry: dict[str, DataFrame], name: str, df: DataFrame) -> DataFrame:
    if name in registry:
        df = conform_to_schema(df, registry[name].schema)
        registry[name] = registry[name].unionByName(df)
    else:
        registry[name] = df
    return df
