"""Document quality by weak supervision: rules vote or abstain, and their votes are weighed.

Each rule looks at one trait of a text and votes "poor", votes "fine" or
abstains. How often a rule is right is not given: expectation-maximisation
finds, from all documents' votes, how often each rule votes "poor" on poor and
on fine documents, and with that the probability that a document is fine. Only
the counts of distinct vote patterns leave the tasks (at most three to the
number of rules), so the fit is the same small computation for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalake.llm.textbytes import ALPHANUMERIC, LEADING, SPACE, Chunk, SubstringHash, chunks, mix, whole_windows, window_hashes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_LETTER = _UPPER | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A))
_STRESS = np.isin(np.arange(256), list(b"!?"))

#: Counts taken from every text.
TRAITS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_letters", "n_stress", "n_short_words", "n_marks",
)

#: Rules as (numerator, denominator, fine up to, poor from): the ratio votes
#: "fine" up to the first bound, "poor" from the second, and abstains between
#: them or when the denominator is below RULE_MINIMUM.
RULES = (
    ("n_symbols", "n_words", 0.05, 0.2),
    ("n_upper", "n_letters", 0.15, 0.4),
    ("n_stress", "n_words", 0.1, 0.4),
    ("n_repeat_words", "n_words", 0.1, 0.2),
    ("n_dup_lines", "n_lines", 0.1, 0.3),
    ("n_long_words", "n_plain_words", 0.85, 0.97),
    ("word_chars", "n_words", 8.0, 12.0),
)
RULE_MINIMUM = 5


def _per_text(chunk: Chunk, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has (its closing line feed must not be marked)."""
    return np.add.reduceat(marks[chunk.data], chunk.starts, dtype=np.int64)


def _pairs_in_text(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Neighbouring entries of equal hash and text, once the entries are put in order."""
    keys = hashes ^ mix(text.astype(np.uint64))
    order = np.argsort(keys)
    same = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[same], order[same + 1]


def chunk_traits(chunk: Chunk) -> dict[str, np.ndarray]:
    """The counts of TRAITS for each text of a chunk."""
    texts = len(chunk.starts)
    hashes = SubstringHash(chunk.data)
    starts, ends = chunk.words(~SPACE)
    first = chunk.first_of(starts)
    n_words = np.diff(first)

    windows = window_hashes(hashes.of(starts, ends), REPEAT_WINDOW)
    inside = np.flatnonzero(whole_windows(first, REPEAT_WINDOW))
    owner = np.repeat(np.arange(texts), n_words)
    repeated = np.zeros(len(starts) + REPEAT_WINDOW, bool)
    for twin in _pairs_in_text(windows[inside], owner[inside]):
        repeated[inside[twin] + REPEAT_WINDOW - 1] = True
    so_far = np.concatenate(([0], np.cumsum(repeated)))
    covered = so_far[REPEAT_WINDOW : len(starts) + REPEAT_WINDOW] > so_far[: len(starts)]

    line_starts, line_ends = chunk.lines()
    at_word = np.searchsorted(starts, line_starts)
    filled = at_word < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(chunk.starts, line_starts, side="right") - 1
    lines = np.bincount(line_text, minlength=texts)
    again = line_text[_pairs_in_text(hashes.of(line_starts, line_ends), line_text)[0]]

    characters = np.concatenate(([0], np.cumsum(LEADING[chunk.data])))
    length = characters[ends] - characters[starts]
    plain = np.concatenate(([0], np.cumsum(ALPHANUMERIC[chunk.data])))
    marks = plain[ends] == plain[starts]  # words such as "|" that have no letter or digit
    return {
        "n_words": n_words,
        "word_chars": _per_text(chunk, LEADING & ~SPACE),
        "n_symbols": _per_text(chunk, _SYMBOL),
        "n_dup_lines": np.bincount(again, minlength=texts),
        "n_repeat_words": np.bincount(owner[covered], minlength=texts),
        "n_lines": lines,
        "n_upper": _per_text(chunk, _UPPER),
        "n_letters": _per_text(chunk, _LETTER),
        "n_stress": _per_text(chunk, _STRESS),
        "n_short_words": np.bincount(owner[(length <= 3) & ~marks], minlength=texts),
        "n_marks": np.bincount(owner[marks], minlength=texts),
    }


def base_failed(traits: dict[str, np.ndarray]) -> np.ndarray:
    """Texts that are too short or mostly repeat themselves, whatever the rules say."""
    words = traits["n_words"]
    return (words < MIN_WORDS) | (100 * traits["n_repeat_words"] > MAX_REPEAT_PERCENT * words)


def votes(traits: dict[str, np.ndarray]) -> np.ndarray:
    """One row per text, one column per rule: 1 for poor, 0 for fine, -1 for no vote."""
    plain = traits["n_words"] - traits["n_marks"]
    traits = traits | {"n_plain_words": plain, "n_long_words": plain - traits["n_short_words"]}
    cast = np.full((len(traits["n_words"]), len(RULES)), -1, np.int8)
    for i, (part, whole, fine, poor) in enumerate(RULES):
        ratio = traits[part] / np.maximum(traits[whole], 1)
        able = traits[whole] >= RULE_MINIMUM
        cast[able & (ratio <= fine), i] = 0
        cast[able & (ratio >= poor), i] = 1
    return cast


class RuleWeights:
    """How often each rule votes "poor" on poor and on fine documents, and how many documents are poor."""

    # What is expected of a rule on fine documents before any are seen, and how many documents that counts for.
    FALSE_ALARMS = 0.001
    PRIOR_DOCUMENTS = 100

    def __init__(self, rules: int = len(RULES)):
        self.poor_share = 0.1
        self.alarms = np.array([np.full(rules, self.FALSE_ALARMS), np.full(rules, 0.5)])  # on fine, on poor

    def fine_probability(self, cast: np.ndarray) -> np.ndarray:
        """Posterior probability that a document with these votes is fine."""
        alarm, clear = (cast == 1).astype(float), (cast == 0).astype(float)
        log = alarm @ np.log(self.alarms).T + clear @ np.log1p(-self.alarms).T
        log += np.log([1 - self.poor_share, self.poor_share])
        return 1 / (1 + np.exp(log[:, 1] - log[:, 0]))

    def fit(self, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9) -> RuleWeights:
        """Expectation-maximisation over distinct vote patterns and their numbers of documents.

        All rates are free; the prior counts keep them off 0 and 1 and fade as documents are added.
        """
        prior = np.array([[self.PRIOR_DOCUMENTS], [1]])
        expected = np.array([[self.FALSE_ALARMS], [0.5]])
        while len(patterns):
            fine = self.fine_probability(patterns)
            weights = np.stack((fine, 1 - fine)) * counts
            alarms = (weights @ (patterns == 1) + prior * expected) / (weights @ (patterns >= 0) + prior)
            poor_share = np.clip(weights[1].sum() / counts.sum(), 1e-4, 0.5)
            moved = max(np.abs(alarms - self.alarms).max(), abs(poor_share - self.poor_share))
            self.alarms, self.poor_share = alarms, poor_share
            if moved < tolerance:
                break
        return self


def fit_rules(documents: DataFrame, text: str = "text") -> RuleWeights:
    """Weigh the rules by the votes on all documents."""

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 3 ** np.arange(len(RULES))
        seen = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                seen += np.bincount((votes(chunk_traits(chunk)) + 1) @ weights, minlength=len(seen))
        codes = np.flatnonzero(seen)
        yield pa.record_batch([codes, seen[codes]], names=["pattern", "documents"])

    counted = (
        documents.select(text)
        .mapInArrow(patterns, "pattern long, documents long")
        .groupBy("pattern")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
    )
    codes = counted["pattern"].to_numpy(np.int64)
    cast = (codes[:, None] // 3 ** np.arange(len(RULES))) % 3 - 1
    return RuleWeights().fit(cast, counted["documents"].to_numpy(np.int64))


def judge_quality(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, TRAITS, ``base_failed``, ``fine_probability`` and ``kept``.

    A null text has no words. Rows are judged one by one, so repeated rows
    give repeated results, and an empty table gives none. ``kept`` is false
    for texts that fail the base conditions, else whether the document is more
    likely fine than poor.
    """
    weights = fit_rules(documents, text)
    source = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                traits = chunk_traits(chunk)
                failed, fine = base_failed(traits), weights.fine_probability(votes(traits))
                columns = [batch.column(0)[chunk.rows], *traits.values(), failed, fine, ~failed & (fine >= 0.5)]
                yield pa.record_batch(
                    [pa.array(c) for c in columns],
                    names=["doc_id", *traits, "base_failed", "fine_probability", "kept"],
                )

    counts = ", ".join(f"{t} long" for t in TRAITS)
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(
        judge, f"doc_id {kind}, {counts}, base_failed boolean, fine_probability double, kept boolean"
    )


def keep_fine_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns."""
    weights = fit_rules(documents, text)
    place = documents.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.zeros(0, bool)]
            for chunk in chunks(batch.column(place)):
                traits = chunk_traits(chunk)
                kept.append(~base_failed(traits) & (weights.fine_probability(votes(traits)) >= 0.5))
            yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(keep, documents.schema)
