"""Corpus table definitions with explicit schemas."""

from tickloom.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality BIGINT, toxic BIGINT")
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
EMBEDDINGS = Table("embeddings", "vec_id BIGINT, embedding ARRAY<DOUBLE>")
CONVERSATIONS = Table(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)

# Job inputs: raw transcripts, configuration and labelled training data.
TRANSCRIPTS = Table("transcripts", "conv_id BIGINT, text STRING")
HOST_RULES = Table("host_rules", "verdict STRING, host STRING, path STRING")
SOURCE_WEIGHTS = Table("source_weights", "source STRING, weight DOUBLE")
LABELLED_TURNS = Table(
    "labelled_turns", "turns ARRAY<STRUCT<role STRING, text STRING>>"
)
LABELLED_SPANS = Table(
    "labelled_spans", "text STRING, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>"
)
