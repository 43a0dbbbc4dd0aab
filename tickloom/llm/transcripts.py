"""Parse raw chat transcripts into role-labelled turns and render them in a canonical format.

Transcripts use many speaker marker styles, omit markers, and quote lines that look like markers.
A hidden Markov model (HMM) therefore labels all lines jointly. Each state encodes a role and
whether the line starts or continues a turn. Line features are conditionally independent given the
state, and Viterbi decoding finds the most likely state sequence.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    desc,
    expr,
    format_string,
    lit,
    replace,
    transform,
)

ROLES = ("user", "assistant", "system")
TURNS_TYPE = "ARRAY<STRUCT<role STRING, text STRING>>"
MAX_FEATURES = 4096

# State 2 * r starts a turn for role r, and state 2 * r + 1 continues it.
_NUM_STATES = 2 * len(ROLES)
_START_STATE = _NUM_STATES
_SMOOTHING = 0.1
_LINE_BREAK = re.compile(r"\r?\n")
_NAME = r"([^\W\d_][\w.-]{0,19}(?: [\w.-]{1,20})?)"
_TIME = r"(?:\[\d\d?:\d\d(?::\d\d)?\] )?"
# Speaker marker patterns, keyed by style.
_MARKERS = {
    "colon": re.compile(rf"{_TIME}{_NAME}:(?: |$)"),
    "bracket": re.compile(rf"{_TIME}[\[<]\|?{_NAME}\|?[\]>]:? ?"),
    "heading": re.compile(rf"#{{1,4}} {_NAME}(?::(?: |$)|$)"),
    "bold": re.compile(rf"\*\*{_NAME}(?::\*\*|\*\*:) ?"),
}


class Line(NamedTuple):
    """A line's raw text, its text with the marker stripped (None if no marker), and features."""

    text: str
    unmarked: str | None
    features: tuple[str, ...]


@dataclass(frozen=True)
class TranscriptModel:
    """HMM transition (including from the start state) and emission log probabilities."""

    transitions: np.ndarray
    emissions: dict[str, np.ndarray]

    def likeliest_states(self, lines: Sequence[Line]) -> list[int]:
        scores = self.transitions[_START_STATE] + self.evidence(lines[0])
        backpointers = np.empty((len(lines), _NUM_STATES), np.int8)
        for i in range(1, len(lines)):
            path_scores = scores[:, None] + self.transitions[:_NUM_STATES]
            backpointers[i] = path_scores.argmax(axis=0)
            scores = path_scores.max(axis=0) + self.evidence(lines[i])
        states = [int(scores.argmax())]
        for i in range(len(lines) - 1, 0, -1):
            states.append(int(backpointers[i, states[-1]]))
        return states[::-1]

    def evidence(self, line: Line) -> np.ndarray:
        """Return the log likelihood per state, ignoring unseen features such as new names."""
        return sum(self.emissions.get(feature, 0.0) for feature in line.features)

    def parse(self, transcript: str | None) -> list[dict[str, str]]:
        lines = parse_lines(_LINE_BREAK.split(transcript or ""))
        non_blank = [line for line in lines if line.features]
        states = iter(self.likeliest_states(non_blank) if non_blank else ())
        turns = []
        for line in lines:
            role, is_continuation = (
                divmod(next(states), 2) if line.features else (None, True)
            )
            if not is_continuation:
                turns.append(
                    (
                        ROLES[role],
                        [line.text if line.unmarked is None else line.unmarked],
                    )
                )
            elif turns:
                turns[-1][1].append(line.text)
        return [
            {"role": role, "text": "\n".join(texts).strip()} for role, texts in turns
        ]


def parse_lines(texts: Sequence[str]) -> list[Line]:
    """Extract features for each line of a transcript. Blank lines get no features or state."""
    lines = []
    in_code_block = False
    separator = "start"
    speakers = {}
    for text in texts:
        if not text.strip():
            lines.append(Line(text, None, ()))
            separator = "blank" if separator == "none" else separator
            continue
        matches = ((style, pattern.match(text)) for style, pattern in _MARKERS.items())
        style, marker = next((match for match in matches if match[1]), ("none", None))
        unmarked = text[marker.end() :] if marker else None
        if in_code_block:
            features = ["marker code"]
        else:
            last_char = text.rstrip()[-1]
            features = [
                f"marker {style} after {separator}",
                f"ending {last_char if last_char in '.?!:' else 'other'}",
                f"length {min(len(text).bit_length(), 12)}",
            ]
            if marker:
                name = marker[1].lower()
                speaker_index = min(
                    speakers.setdefault(name, len(speakers)), len(ROLES)
                )
                features += [f"name {name}", f"speaker {speaker_index}"]
        lines.append(Line(text, unmarked, tuple(features)))
        in_code_block ^= text.count("```") % 2 == 1
        separator = "marker" if unmarked == "" else "none"
    return lines


def fit_transcript_model(
    labelled_df: DataFrame,
    turns_column: str = "turns",
    *,
    max_features: int = MAX_FEATURES,
) -> TranscriptModel:
    """Fit the HMM from transition and emission counts over all labelled transcripts.

    `turns_column` holds each transcript's raw turns, markers included, as structs of `role` and
    `text`. Joining the texts with newlines gives the transcript. The model keeps the `max_features`
    most frequent features and treats rarer speaker names as unseen. Null transcripts and turns with
    null text or an unknown role are skipped. With empty input, all roles are equally likely.
    """

    def count_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counter = Counter(
                event
                for turns in batch["turns"]
                for event in _iter_transitions_and_emissions(turns.as_py())
            )
            if counter:
                events, states = zip(*counter)
                yield pa.record_batch(
                    {"event": events, "state": states, "n": list(counter.values())}
                )

    state_sums = [
        expr(f"sum(if(state = {state}, n, 0))") for state in range(_NUM_STATES)
    ]
    counts_df = (
        labelled_df.select(col(turns_column).alias("turns"))
        .mapInArrow(count_events, "event STRING, state BIGINT, n BIGINT")
        .groupBy("event")
        .agg(array(*state_sums), F.sum("n").alias("n"))
        .orderBy(col("event").startswith("name "), desc("n"), "event")
    )
    event_counts = {
        event: np.array(counts, float)
        for event, counts, _ in counts_df.take(max_features)
    }

    transition_counts = np.stack(
        [
            event_counts.pop(f"from {state}", np.zeros(_NUM_STATES))
            for state in range(_START_STATE + 1)
        ]
    )
    from_state, to_state = np.indices(transition_counts.shape)
    transition_counts = (transition_counts + _SMOOTHING) * (
        (to_state % 2 == 0) | (to_state // 2 == from_state // 2)
    )
    totals = defaultdict(float)
    for feature, counts in event_counts.items():
        totals[feature.partition(" ")[0]] += counts + _SMOOTHING
    with np.errstate(divide="ignore"):
        transitions = np.log(
            transition_counts / transition_counts.sum(axis=1, keepdims=True)
        )
    emissions = {
        feature: np.log((counts + _SMOOTHING) / totals[feature.partition(" ")[0]])
        for feature, counts in event_counts.items()
    }
    return TranscriptModel(transitions, emissions)


def format_transcripts(
    transcripts: DataFrame, model: TranscriptModel, text_column: str = "text"
) -> DataFrame:
    """Add parsed `turns` and rendered `chat` columns, overwriting them if they exist.

    Each turn has a `role` and a `text`, with the marker and surrounding whitespace stripped. A null
    or blank transcript yields no turns and an empty chat. Ties resolve to the lowest state index.
    Rows are parsed independently, so duplicates are preserved and empty input gives empty output.
    """
    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])

    @arrow_udf(TURNS_TYPE)
    def parse_turns(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.parse(text) for text in texts.to_pylist()], pa.list_(turn_type)
        )

    parsed_df = transcripts.withColumn("turns", parse_turns(text_column))
    return parsed_df.withColumn("chat", render_chat(col("turns")))


def render_chat(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = replace(turn["text"], lit("<|im_"), lit("< |im_"))
        return format_string("<|im_start|>%s\n%s<|im_end|>\n", turn["role"], text)

    return array_join(transform(turns, render_turn), "")


def _iter_transitions_and_emissions(
    turns: list[dict | None] | None,
) -> Iterator[tuple[str, int]]:
    """Yield an (event, state) pair for each transition and emission in a labelled transcript."""
    valid_turns = [turn for turn in turns or () if turn and turn["text"] is not None]
    lines_per_turn = [_LINE_BREAK.split(turn["text"]) for turn in valid_turns]
    lines, prev_state = (
        iter(parse_lines(list(chain.from_iterable(lines_per_turn)))),
        _START_STATE,
    )
    for turn, turn_lines in zip(valid_turns, lines_per_turn):
        non_blank = [line for line in islice(lines, len(turn_lines)) if line.features]
        if turn["role"] in ROLES:
            for i, line in enumerate(non_blank):
                state = 2 * ROLES.index(turn["role"]) + (i > 0)
                yield from (
                    (event, state) for event in (f"from {prev_state}", *line.features)
                )
                prev_state = state
