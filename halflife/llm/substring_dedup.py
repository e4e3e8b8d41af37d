"""Removing passages that repeat across documents, by sliding sentence spans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halflife.llm.columns import quoted, unused_name
from halflife.llm.text_hashing import WordHasher, mix, text_slices
from halflife.session import materialize

SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?"))
LONG_SENTENCE = 6
NEARBY = 3


class SpanHasher:
    """Sentences of texts, and a hash for each run of several consecutive ones."""

    def __init__(self, sentences: int, words: int) -> None:
        self._hasher, self._sentences, self._words = WordHasher(), sentences, words

    def spans(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where each sentence begins and its text; the hashed runs' first and last + 1
        sentence and their hashes.

        A sentence ends behind a word that ends in a full stop, exclamation or question
        mark, and at a line end. So that long sentences don't hide a passage that begins
        or ends inside them, one also ends behind a later word whose hash is the least of
        ``NEARBY`` words on both sides, once ``LONG_SENTENCE`` words have passed without such
        an end. All this depends on nearby words of the same text only: the same passage is cut
        alike in every document, and a text alike whatever texts are beside it.
        """
        hashes, begin, end, first_word = self._hasher.words(data, starts)
        n = len(hashes)
        lines = np.concatenate(([0], np.cumsum(data == 10)))
        stops = SENTENCE_ENDS[data[end - 1]]
        stops[:-1] |= lines[begin[1:]] > lines[end[:-1]]
        n_words = np.diff(first_word)
        stops[first_word[1:][n_words > 0] - 1] = True
        since = np.arange(n) - np.maximum.accumulate(np.where(stops, np.arange(n), -1)) if n else stops
        # Gaps between the texts keep each word's neighbours within its own.
        place = np.arange(n) + NEARBY * np.repeat(np.arange(1, len(starts)), n_words)
        around = np.full(n + NEARBY * len(starts), 2**64 - 1, np.uint64)
        around[place] = hashes
        least = np.min([around[place + i] for i in range(-NEARBY, NEARBY + 1)], axis=0)
        stops |= (since > LONG_SENTENCE) & (hashes == least)
        fresh = np.concatenate(([True], stops[:-1])) if n else stops
        sentence = np.flatnonzero(fresh)
        text = np.searchsorted(first_word, sentence, side="right") - 1
        # Prefix sums give the hash of any range of words at once.
        up, down = self._hasher._up, self._hasher._down
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:n])))
        bounds = np.append(sentence, n)
        last = np.maximum(np.arange(len(sentence)) + self._sentences, np.searchsorted(bounds, sentence + self._words))
        of_text = np.searchsorted(sentence, first_word[text + 1]) if n else last
        whole = np.flatnonzero(last <= of_text)
        # The shortest run up to each sentence, too: else a text's last ones may be in none.
        until = np.arange(1, len(sentence) + 1)
        start = np.minimum(until - self._sentences, np.searchsorted(bounds, bounds[1:] - self._words, side="right") - 1)
        back = np.flatnonzero(start >= (np.searchsorted(sentence, first_word[text]) if n else 0))
        back = back[last[start[back]] != until[back]]
        first, last = np.concatenate((whole, start[back])), np.concatenate((last[whole], until[back]))
        order = np.lexsort((last, first))
        first, last = first[order], last[order]
        a, b = bounds[first], bounds[last]
        runs = mix((total[b] - total[a]) * down[a] + (b - a).astype(np.uint64))
        return begin[sentence], text, first, last, runs.view(np.int64)


def _runs(batches: Iterator[pa.RecordBatch], sentences: int, words: int) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher(sentences, words)
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, last, data, starts in text_slices(batch.column(1)):
            _, text, whole, _, runs = hasher.spans(data, starts)
            yield pa.record_batch({"run": pa.array(runs), "id": pa.array(ids[first:last][text[whole]])})


def _without(texts: pa.Array, repeated: pa.Array, sentences: int, words: int) -> pa.Array:
    """The texts without the sentences of repeated runs and of runs met before in the text."""
    hasher, parts = SpanHasher(sentences, words), [pa.array([], pa.string())]
    for first, last, data, starts in text_slices(texts):
        out = []
        begins, text, whole, ends, runs = hasher.spans(data, starts)
        of_text = np.searchsorted(text[whole], np.arange(last - first + 1))
        sentence_of_text = np.searchsorted(text, np.arange(last - first + 1))
        for i in range(last - first):
            at = slice(of_text[i], of_text[i + 1])
            again = np.ones(at.stop - at.start, dtype=bool)
            again[np.unique(runs[at], return_index=True)[1]] = False
            told = repeated[first + i]
            if told.is_valid:
                again |= np.isin(runs[at], told.values.to_numpy())
            raw = data[starts[i] : starts[i + 1]]
            if again.any():
                edges = np.zeros(sentence_of_text[i + 1] - sentence_of_text[i] + 1, dtype=np.int64)
                np.add.at(edges, whole[at][again] - sentence_of_text[i], 1)
                np.add.at(edges, ends[at][again] - sentence_of_text[i], -1)
                keep = np.cumsum(edges)[:-1] == 0
                bounds = np.append(begins[sentence_of_text[i] : sentence_of_text[i + 1]], starts[i + 1])
                raw = raw[np.concatenate((np.full(bounds[0] - starts[i], keep.any()), np.repeat(keep, np.diff(bounds))))]
            out.append(raw.tobytes().decode() if texts[first + i].is_valid else None)
        parts.append(pa.array(out, pa.string()))
    return pa.concat_arrays(parts)


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sentences: int = 3, words: int = 20
) -> DataFrame:
    """``docs`` with every repeated passage left in one place only.

    From each sentence on, and up to each sentence, the shortest run of at least
    ``sentences`` sentences and ``words`` words is hashed. Where runs are equal, white space and the case of A-Z
    aside, the one in the document of smallest id stays, and of several in that document
    the first. Sentences that any other one covers are removed, with the white space
    behind them; the rest of the text stays as it is.

    A text that repeats as a whole ends up empty; the row stays. Null texts stay null;
    texts shorter than a run are left alone. Rows that repeat an id count as one document:
    what is removed from one is removed from all. Rows without an id lose only what
    repeats within them. Other columns are untouched.
    """
    texts = docs.select(F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(text_column)).cast("string").alias("text"))
    runs = texts.where("id IS NOT NULL AND text IS NOT NULL").mapInArrow(lambda batches: _runs(batches, sentences, words), "run long, id long")
    first = runs.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    # Stored, so that the join below can split the rows of a run that very many texts have.
    first = materialize(first.select("run", "first"), "repeated")
    id_name, runs_name = unused_name(docs, "id_with_repeats"), unused_name(docs, "repeated_runs")
    repeated = runs.join(first, "run").where("id > first").groupBy(F.col("id").alias(id_name)).agg(F.collect_set("run").alias(runs_name))

    @F.arrow_udf("string")
    def without(texts_: pa.Array, repeated_: pa.Array) -> pa.Array:
        return _without(texts_, repeated_, sentences, words)

    marked = docs.join(repeated, F.col(quoted(id_column)).cast("long") == F.col(id_name), "left")
    return marked.withColumn(text_column, without(F.col(quoted(text_column)).cast("string"), runs_name)).drop(id_name, runs_name)
